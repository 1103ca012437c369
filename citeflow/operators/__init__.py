"""Skew-tolerant DataFrame operators that are independent of the ticket domain."""

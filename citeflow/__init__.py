"""Data quality checks and analytics for speeding tickets, on PySpark."""

from citeflow.domain.dataset import Dataset
from citeflow.policy import DEFAULT_POLICY, FeeSchedule, Policy

__all__ = ["DEFAULT_POLICY", "Dataset", "FeeSchedule", "Policy"]

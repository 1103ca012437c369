"""Incremental jobs built on Structured Streaming.

Each job processes any new input files, updates its stored tables and returns their contents.
Rerun a job with the same ``output_dir`` to resume from its checkpoint.
"""

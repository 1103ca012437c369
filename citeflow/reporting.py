"""Logging of the summary reports that jobs emit alongside their results.

Reports go to the ``citeflow`` logger, or to stderr if the application has not configured logging.
"""

import logging
import sys
from collections.abc import Mapping

from pyspark.sql import DataFrame

from citeflow.session import run_concurrently

_logger = logging.getLogger("citeflow")
_logger.setLevel(logging.INFO)


def report(message: str) -> None:
    """Log a message at INFO level, falling back to stderr if no handler is configured."""
    if _logger.hasHandlers():
        _logger.info(message)
    elif _logger.isEnabledFor(logging.INFO):
        print(message, file=sys.stderr)


def report_tables(tables: Mapping[str, DataFrame]) -> None:
    """Collect and log tables. Use only for results of bounded size, such as a summary or a top ten."""
    for formatted_table in run_concurrently(_format_table, tables).values():
        report(formatted_table)


def _format_table(title: str, rows: DataFrame) -> str:
    lines = [rows.columns]
    lines += [
        ["null" if value is None else str(value) for value in row]
        for row in rows.collect()
    ]
    widths = [max(map(len, column)) for column in zip(*lines)]
    table = "\n".join(
        "  ".join(map(str.ljust, line, widths)).rstrip() for line in lines
    )
    return f"{title}\n{table}\n"

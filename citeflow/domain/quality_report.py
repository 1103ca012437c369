"""Data quality reports for a ticket validation run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from citeflow.domain.tickets import REJECT_COLUMNS, ticket_rules
from citeflow.operators import rules
from citeflow.policy import Policy


def get_rejected_tickets(checked_tickets: DataFrame) -> DataFrame:
    """Return the invalid tickets with their validation errors."""
    return checked_tickets.where(~col("is_valid")).select(*REJECT_COLUMNS)


def compute_quality_counts(tickets: DataFrame, policy: Policy) -> DataFrame:
    """Return a single row with the counts needed for the quality summary and error breakdown."""
    return rules.count_violations(tickets, ticket_rules(policy))


def build_quality_reports(
    checked_tickets: DataFrame, counts: DataFrame, sample_size: int = 5
) -> dict[str, DataFrame]:
    """Build the summary and error breakdown from ``counts``, plus a sample of rejected tickets."""
    return {
        "quality_summary": rules.summary(counts),
        "error_breakdown": rules.violation_breakdown(counts),
        "sample_rejects": get_rejected_tickets(checked_tickets).limit(sample_size),
    }

"""End-to-end pipeline that reads the raw files and answers the three analysis questions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from citeflow.domain import questions, registers
from citeflow.domain.quality_report import build_quality_reports, compute_quality_counts
from citeflow.domain.questions import NAME_COLUMNS
from citeflow.domain.tickets import checked
from citeflow.policy import DEFAULT_POLICY, Policy
from citeflow.reporting import report_tables
from citeflow.schemas import TICKET_FIELDS
from citeflow.session import run_concurrently
from citeflow.sources import automobile_xml, damage, people_csv, ticket_json
from citeflow.sources.stored import overwrite_table
from citeflow.sources.workspace import materialize_all


def ticket_reports_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Read the raw files, validate and audit the tickets, and answer the three questions.

    The questions are (1) the top officer by ticket count, (2) the top three months and (3) the top ten payers.
    Data quality, foreign key and trend reports are emitted as a side effect. If ``output_dir`` is set,
    each report and the answers are also written there as separate tables. With ``strict``, corrupt data
    in any file raises ``CorruptInputError`` before any report is built.
    """
    if strict:
        damage.raise_if_corrupt(damage.find_all_corruption(spark, data_dir))
    reports = build_reports(
        ticket_json.read_tickets(spark, data_dir).select(*TICKET_FIELDS),
        people_csv.read_people(spark, data_dir),
        automobile_xml.read_automobiles(spark, data_dir),
        policy,
    )
    if output_dir:
        reports = run_concurrently(
            lambda name, df: overwrite_table(df, f"{output_dir}/{name}"), reports
        )
    answers_df = reports.pop("answers")
    report_tables(reports)
    return answers_df


def build_reports(
    tickets_df: DataFrame,
    people_df: DataFrame,
    automobiles_df: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> dict[str, DataFrame]:
    """Build all reports, keyed by name. Each input is materialized once and reused across reports."""
    tickets_df, people_df, automobiles_df = materialize_all(
        tickets=checked(tickets_df, policy).drop("issued_at"),
        people=people_df.select("id", *NAME_COLUMNS, "profession"),
        automobiles=automobiles_df.select("license_plate", "person_id"),
    )
    officers_df = registers.officers(people_df, policy)
    valid_df = tickets_df.where("is_valid")
    (
        quality_counts_df,
        key_audit_df,
        monthly_counts_df,
        top_officer_df,
        top_payers_df,
    ) = materialize_all(
        counts=compute_quality_counts(tickets_df, policy),
        key_audit=questions.audit_foreign_keys(tickets_df, officers_df, automobiles_df),
        per_month=questions.count_per_month(valid_df),
        busiest_officer=questions.rank_top_officers(
            questions.count_per_officer(valid_df, officers_df), 1
        ),
        payers=questions.rank_top_payers(
            questions.sum_fees_per_owner(valid_df, automobiles_df, people_df), 10
        ),
    )
    return {
        **build_quality_reports(tickets_df, quality_counts_df),
        "key_audit": key_audit_df,
        "yearly_trend": questions.sum_per_year(monthly_counts_df),
        "seasonal_trend": questions.sum_per_month_of_year(monthly_counts_df),
        "monthly_timeline": questions.timeline(monthly_counts_df),
        "answers": _union_rankings(
            top_officer_df,
            questions.rank_top_months(monthly_counts_df, 3),
            top_payers_df,
        ),
    }


def _union_rankings(
    officers_df: DataFrame, months_df: DataFrame, payers_df: DataFrame
) -> DataFrame:
    """Union the three rankings under a common schema, tagging each row with its question number."""
    rankings = [
        officers_df.withColumnsRenamed(
            {"officer_id": "subject", "ticket_count": "tickets"}
        ),
        months_df.withColumnsRenamed(
            {"year_month": "subject", "ticket_count": "tickets"}
        ),
        payers_df.withColumnsRenamed(
            {
                "person_id": "subject",
                "number_of_tickets": "tickets",
                "total_fees_paid": "fees",
            }
        ),
    ]
    numbered_dfs = [
        df.withColumn("question", lit(n)) for n, df in enumerate(rankings, start=1)
    ]
    combined_df = reduce(lambda acc, df: acc.unionByName(df, True), numbered_dfs)
    return combined_df.select(
        "question", "rank", "subject", *NAME_COLUMNS, "tickets", "fees"
    )

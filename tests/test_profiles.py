"""Tests that column profiles are exact and each task aggregates one column at a time."""

from citeflow.operators.profiling import column_profile
from citeflow.plans.profiles import profile_sources
from tests.building import write_raw_files
from tests.comparing import assert_same_rows, collect_rows
from tests.measuring import get_plan_metric


def test_each_column_is_aggregated_separately(spark):
    df = spark.range(1_000, numPartitions=2).selectExpr(
        "id", "string(id) AS value", "nullif(id % 500, 0) AS count", "date(null) AS day"
    )
    profile_df = column_profile(df)
    assert_same_rows(
        map(tuple, profile_df.collect()),
        [
            ("id", 1_000, 0, 1_000),
            ("value", 1_000, 0, 1_000),
            ("count", 1_000, 2, 500),
            ("day", 1_000, 1_000, 1),
        ],
    )
    assert max(get_plan_metric(profile_df, "HashAggregate", "numOutputRows")) == 1_000


def test_raw_files_are_not_reparsed_per_column(spark, tmp_path):
    # The people records are synthetic.
    files = {
        "1_people_1.csv": "header\n1|Ada\n2|Ada\n2|\n",
        "1_speeding_tickets_1.json": '{"speeding_tickets": []}',
        "1_automobiles_1.xml": "<automobiles></automobiles>",
    }
    profile_df = profile_sources(spark, write_raw_files(tmp_path, files))
    assert not any(path.endswith(".csv") for path in profile_df.inputFiles())
    counts = {
        (table, column): tuple(stats)
        for table, column, *stats in collect_rows(profile_df)
    }
    assert len(counts) == 23
    assert counts["people", "first_name"] == (3, 1, 2) and counts["tickets", "id"] == (
        0,
        0,
        0,
    )

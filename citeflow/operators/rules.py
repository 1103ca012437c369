"""Validate rows against declarative rules and count the violations in a single pass."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)


class Rule(NamedTuple):
    """A named validation rule. A row violates it when ``fails`` is true; null counts as passing."""

    name: str
    fails: Column


def required(column: str, name: str) -> Rule:
    """Build a not-null rule for the column. Empty strings pass."""
    return Rule(name, isnull(column))


def passes(rules: Sequence[Rule]) -> Column:
    """Return a non-null boolean column that is true when a row violates none of the rules."""
    false_lit = lit(False)
    return ~reduce(or_, (coalesce(rule.fails, false_lit) for rule in rules), false_lit)


def messages(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of the violated rules, in declaration order."""
    return concat_ws(", ", *(when(rule.fails, rule.name) for rule in rules))


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``validation_errors`` and ``is_valid`` to every row."""
    return df.withColumns(
        {"validation_errors": messages(rules), "is_valid": passes(rules)}
    )


def count_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row of counts for ``summary``, ``violations_per_rule`` and ``violation_breakdown``."""
    failure_counts = [
        struct(lit(rule.name).alias("rule"), count_if(rule.fails).alias("failing_rows"))
        for rule in rules
    ]
    return df.agg(
        count("*").alias("total_rows"),
        count_if(passes(rules)).alias("valid_rows"),
        array(*failure_counts).alias("failures"),
    )


def summary(counts: DataFrame) -> DataFrame:
    """Return the total, valid and invalid row counts and the percentage valid (null if there are no rows)."""
    total = col("total_rows")
    valid = col("valid_rows")
    return counts.select(
        total.alias("total_records"),
        valid.alias("valid_records"),
        (total - valid).alias("invalid_records"),
        bround(try_divide(100 * valid, total), 2).alias("quality_score"),
    )


def violations_per_rule(counts: DataFrame) -> DataFrame:
    """Return one row per rule, including rules with no violations."""
    return counts.select(inline("failures"), "total_rows")


def violation_breakdown(counts: DataFrame) -> DataFrame:
    """Return the violated rules, most frequent first."""
    return (
        violations_per_rule(counts)
        .where(col("failing_rows") > 0)
        .select(
            col("rule").alias("error_type"), col("failing_rows").alias("error_count")
        )
        .orderBy(desc("error_count"), "error_type")
    )

"""Type inference for raw strings.

A ``TypeCasts`` mapping lists candidate types from narrowest to widest. Each type has a function that
takes a SQL string expression and returns the SQL for the cast value, which is null if the cast fails.
Values that match no type remain strings. Two types may overlap only if they are adjacent and the
later one accepts every value that the earlier one does.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

from citeflow.functions.text import SHORT_INTEGER_PATTERN
from citeflow.functions.times import STRICT_DATE_PATTERN, instant_sql

TypeCasts = Mapping[str, Callable[[str], str]]


def _cast_if_matches(pattern: str, type_name: str) -> Callable[[str], str]:
    return (
        lambda text: f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} AS {type_name}) END"
    )


def _cast_finite_double(text: str) -> str:
    double_sql = _cast_if_matches(
        r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z", "DOUBLE"
    )(text)
    return f"CASE WHEN abs({double_sql}) < double('inf') THEN double({text}) END"


PLAIN_TYPES: TypeCasts = {
    "bigint": _cast_if_matches(SHORT_INTEGER_PATTERN, "BIGINT"),
    "date": _cast_if_matches(STRICT_DATE_PATTERN, "DATE"),
}

ALL_TYPES: TypeCasts = {
    "bigint": _cast_if_matches(r"^[+-]?\d+\z", "BIGINT"),
    "double": _cast_finite_double,
    "boolean": _cast_if_matches(r"^(?:true|false)\z", "BOOLEAN"),
    "date": PLAIN_TYPES["date"],
    "timestamp": instant_sql,
}


def infer_narrowest_type(text: str, type_casts: TypeCasts) -> Column:
    """Return an aggregate expression for the first type that matches all non-null values.

    Falls back to ``string`` if no type matches or there are no non-null values.
    """
    matching_types = (
        when(
            expr(f"every({cast(text)} IS NOT NULL) FILTER (WHERE {text} IS NOT NULL)"),
            type_name,
        )
        for type_name, cast in type_casts.items()
    )
    return coalesce(*matching_types, lit("string"))


def type_rank_sql(text: str, type_casts: TypeCasts) -> str:
    """Return SQL for a struct of the first matching type's rank (``rung``) and the value (``text``).

    Null input yields null. Inferring a type from just the min and max of these structs gives the
    same result as inferring it from all values. A value that matches no type may be very long, so
    it is replaced with an empty string.
    """
    candidates = [(cast(text), text) for cast in type_casts.values()] + [(text, "''")]
    cases = (
        f"WHEN {value} IS NOT NULL THEN struct({rank} AS rung, {example} AS text)"
        for rank, (value, example) in enumerate(candidates)
    )
    return f"CASE {' '.join(cases)} END"


def cast_value_sql(text: str, type_name: str, type_casts: TypeCasts) -> str:
    """Return the SQL that casts a string to its inferred type."""
    return type_casts[type_name](text) if type_name in type_casts else text

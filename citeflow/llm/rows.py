"""Helpers for global row numbering, next-row lookups, and join keys that tolerate null or duplicate ids."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    explode,
    from_json,
    greatest,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from citeflow.functions.arrays import count_leading
from citeflow.llm.columns import long_array, wrap_row
from citeflow.session import shuffle_partitions
from citeflow.sources.workspace import materialize

# monotonically_increasing_id() stores the row number within a partition in its lowest 33 bits.
_ROW_BITS = 33

# Sampled rows between range boundaries. At this value, range sizes vary by about an eighth.
_SAMPLES_PER_RANGE = 64


def numbered(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Add a consecutive, zero-based ``position`` column in the given order, using a distributed sort.

    Only one count per partition is collected to the driver. Rows with equal sort keys go to the same
    task, so end ``sort_cols`` with a unique column to avoid skew.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed_df = materialize(
        sorted_df.withColumn("position", monotonically_increasing_id()), "numbered"
    )
    partition_id = shiftright("position", _ROW_BITS).cast("int")
    counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(index, 0) for index in range(max(counts, default=0))), initial=0
    )
    local_index = col("position").bitwiseAND((1 << _ROW_BITS) - 1)
    return indexed_df.withColumn(
        "position", long_array(offsets)[partition_id] + local_index
    )


def with_next_row(
    df: DataFrame, sort_cols: Sequence[Column], values: Mapping[str, Column]
) -> DataFrame:
    """Return each row's ``values`` and the next row's, prefixed with ``next_``. The last row wraps to the first.

    Sampled boundaries split the rows into about one range per shuffle partition, and each boundary row is also
    copied to the preceding range. The rows are therefore shuffled only once, before ``values`` are evaluated.

    Args:
        df: Input rows. Must be materialized, because it is read more than once.
        sort_cols: Numeric, boolean or short string columns to sort by, ascending. Tied rows must have the same
            values. Ties that span several boundaries are salted across those ranges.
        values: Expressions to evaluate for each row, keyed by output column name.
    """
    keyed_df = df.withColumn(
        "_place", struct(*(column.alias(f"_{i}") for i, column in enumerate(sort_cols)))
    )
    fraction = (
        _SAMPLES_PER_RANGE * shuffle_partitions(df.sparkSession) / max(df.count(), 1)
    )
    sample_df = materialize(keyed_df.sample(min(fraction, 1.0), seed=0), "cuts")
    sort_key = col("_place")
    sampled_boundaries = F.filter(
        sort_array(collect_list(sort_key)), lambda _, i: i % _SAMPLES_PER_RANGE == 0
    )
    num_ranges, boundaries_json = sample_df.agg(
        greatest(size(sampled_boundaries), lit(1)), to_json(sampled_boundaries)
    ).first()
    boundaries = from_json(
        lit(boundaries_json), ArrayType(keyed_df.schema["_place"].dataType)
    )
    boundary_counts = {
        "_before": count_leading(
            boundaries, lambda boundary: boundary < sort_key, num_ranges
        ),
        "_reached": count_leading(
            boundaries, lambda boundary: boundary <= sort_key, num_ranges
        ),
    }

    lower_bound = col("_before")
    upper_bound = col("_reached")
    salt = pmod(
        xxhash64(monotonically_increasing_id()),
        greatest(upper_bound - lower_bound, lit(1)),
    )
    assigned_df = keyed_df.withColumns(boundary_counts).withColumns(
        {"_next_cut": upper_bound - salt, "_is_guest": lit(False)}
    )
    boundary_df = (
        sample_df.withColumns(boundary_counts)
        .where(lower_bound < upper_bound)
        .dropDuplicates(["_before"])
    )
    overlap_df = boundary_df.withColumns(
        {
            "_next_cut": explode(sequence(lower_bound, upper_bound - 1)),
            "_is_guest": lit(True),
        }
    )
    combined_df = assigned_df.union(overlap_df).withColumn(
        "_run", pmod("_next_cut", lit(num_ranges)).cast("int")
    )

    # To wrap around, rows before the first boundary sort after the rows that follow the last boundary.
    window = Window.partitionBy("_run").orderBy("_is_guest", upper_bound == 0, sort_key)
    lead_cols = {f"next_{name}": lead(name).over(window) for name in values}
    paired_df = (
        combined_df.repartitionById(num_ranges, "_run")
        .withColumns(dict(values))
        .withColumns(lead_cols)
    )
    return paired_df.where(~col("_is_guest")).select(*values, *lead_cols)


def row_key(identifier: str, *content_cols: str) -> Column:
    """Return a non-null ``key`` column: a 128-bit hash that identifies a row by its id and content."""
    # Use a string: Spark would cast a struct key to join it with one read from a table, adding a shuffle.
    return concat_ws(
        "-", F.hex(xxhash64(identifier)), F.hex(xxhash64(*content_cols))
    ).alias("key")


def join_decisions(
    documents: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Join each row of ``decisions``, whose keys must be unique, to one document wrapped in a ``row`` struct.

    Documents are deduplicated map-side before the shuffle, so duplicates cannot cause skew, and the
    join reuses that shuffle.
    """
    return (
        documents.select(wrap_row(), key).dropDuplicates(["key"]).join(decisions, "key")
    )

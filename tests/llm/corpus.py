"""Small corpora for tests. All texts and sources are synthetic."""

import hashlib
import random
import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Names that collide with the operators' temporary and output columns, plus one that needs quoting.
CLASHING_COLUMNS = "row key size group order serial position copies score kept root _record shard a.b".split()

_VOCABULARY = [
    f"{prefix}{suffix}"
    for prefix in "bdfgklmnprst"
    for suffix in ("ana", "eri", "ilo", "omu", "usé")
]


def random_prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of random words, four sentences per line."""
    rng = random.Random(seed)
    words = rng.choices(_VOCABULARY, k=n_words)
    sentences = [
        " ".join(words[start : start + 8]).capitalize() + "."
        for start in range(0, n_words, 8)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, duplicates and an id collision."""
    return [
        (1, random_prose(1), "a"),
        (2, None, "a"),
        (3, "", "b"),
        (4, " \t\r\n\x0b", None),
        (5, random_prose(5, 80_000), "b"),
        (6, random_prose(6), None),
        (6, random_prose(6), None),
        (7, random_prose(7), "a"),
        (7, random_prose(8), "a"),
        (8, "Émile ZOLA 😀 x", "b"),
        (9, random_prose(1), "b"),
        (None, random_prose(9), "a"),
        (None, random_prose(10), "b"),
        (None, None, None),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame, adding a default source to rows that omit it."""
    return spark.createDataFrame([(*row, "a")[:3] for row in rows], DOCUMENT_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit("extra") for name in CLASHING_COLUMNS}
    return df.withColumns(
        extra_columns | {"tags": create_map(lit("kind"), lit("extra"))}
    )


def turns(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def write_data_folder(data_dir: Path, **tables: DataFrame) -> str:
    for table_name, df in tables.items():
        df.write.parquet(str(data_dir / f"{table_name}.parquet"))
    return str(data_dir)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()

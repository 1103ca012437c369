"""From raw documents to packed training sequences: clean, deduplicate, pseudonymize, mix and pack.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the
last preserve their input columns. The first stage drops null and empty texts, but every stage
accepts them, along with null and duplicate ids, extra columns and empty input.
No stage truncates long texts; packing splits them across several sequences. Tied rows are treated
identically, except that deduplication keeps only one of them and mixing samples identical rows in turn.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch --conf spark.citeflow.pii.secret=... \\
        corpus_pipeline.py hdfs:///corpus hdfs:///sequences
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from citeflow.llm import jobs, mixing, packing, pii, quality_rules, simhash
from citeflow.llm.columns import unwrap_row, wrap_row
from citeflow.session import build_session
from citeflow.sources.workspace import materialize


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules."""
    flagged_df = quality_rules.clean_lines(docs.select(wrap_row(), "text"))
    return _replace_text(flagged_df.where("kept"), "clean_text")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms without dropping any documents."""
    return _replace_text(
        pii.pseudonymize(docs.select(wrap_row(), "text"), jobs.get_pii_key(spark)),
        "text",
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    return mixing.mix_documents(docs, jobs.DEFAULT_MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packing.pack_documents(docs, packing.Vocabulary.load())


STAGES = [
    ("quality_rules", clean),
    ("simhash_near_dedup", deduplicate),
    ("pii", pseudonymize),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results to shared storage."""
    docs = jobs.read(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def _replace_text(df: DataFrame, text_col: str) -> DataFrame:
    """Return the original rows with ``text`` taken from ``text_col``, updating ``n_chars`` if present."""
    row = col("row").withField("text", col(text_col))
    if "n_chars" in df.schema["row"].dataType.names:
        row = row.withField("n_chars", length(text_col).cast("long"))
    return unwrap_row(df.select(row.alias("row")))


def main(argv: Sequence[str] | None = None) -> None:
    """Write the sequences to Parquet. Unlike a trial run, this never falls back to the public default PII key."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    spark = build_session()
    if not spark.conf.get(jobs.PII_KEY_SETTING, None):
        parser.error(f"set {jobs.PII_KEY_SETTING} to the secret key of the pseudonyms")
    run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()

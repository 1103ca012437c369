"""Jobs that apply the operators to whole tables with production settings.

Most jobs read their input tables from a data directory. The digest jobs accept any table with the required
columns and summarize each result as a few metrics and hashes, so two runs are cheap to compare.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from citeflow.llm import (
    chat,
    conversation_repair,
    decontamination,
    fingerprints,
    html_extraction,
    mixing,
    packing,
    periodic_runs,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
)
from citeflow.llm.columns import word_count
from citeflow.llm.conversations import MAX_TURNS_PER_PART, Conversations, Digest
from citeflow.reporting import report

DEFAULT_MIX = mixing.MixConfig(weights=(1, 2, 3), share=1.0, max_copies=3)
PII_KEY_SETTING = "spark.citeflow.pii.secret"

_DEMO_PII_KEY = "citeflow trial key"
_NUM_FOLDS = 5
_ROW_OVERHEAD_BYTES = 16

# Independent DuckDB reference query for the metrics in ``quality_verdicts``.
QUALITY_MEASURES_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, row_number() OVER () AS row_no,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word, 1) OVER later || ' ' || lead(word, 2) OVER later AS phrase
    FROM placed WINDOW later AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM windows WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n
    FROM repeated, (VALUES (0), (1), (2)) AS steps(step) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    len(words) < 50 OR 100 * coalesce(n, 0) > 50 * len(words) AS base_failed
FROM split LEFT JOIN covered USING (row_no)
"""

# Reference query for ``fingerprints.with_neighbours``.
NEIGHBOURS_SQL = """
SELECT doc_id, text, coalesce(lead(text) OVER downwards, first(text) OVER downwards) AS next_text
FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
WINDOW downwards AS (ORDER BY doc_id DESC NULLS LAST, md5(text))
"""

# Reference query for ``compute_chat_digests``, using the raw turns instead of the formatted text.
CHAT_DIGESTS_SQL = """
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(trained) AS loss_chars, sha256(trained) AS loss_sha256
FROM (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS said,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS trained
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
    GROUP BY conv_id
)
"""

# Reference query for ``benchmark_overlaps``, comparing all n-grams instead of fingerprints.
BENCHMARK_OVERLAPS_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS row_no,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
), windows AS MATERIALIZED (
    SELECT is_item, id, row_no, width, start, array_to_string(words[start:start + width - 1], ' ') AS phrase
    FROM (
        SELECT *, unnest(range(1, len(words) - width + 2)) AS start
        FROM split JOIN widths ON NOT is_item OR width = least(len(words), 10)
    )
), hits AS (
    SELECT own.row_no, item.id::VARCHAR AS item_id, unnest(range(own.start, own.start + own.width)) AS place
    FROM windows own JOIN windows item ON own.phrase = item.phrase AND item.is_item AND NOT own.is_item
), found AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (row_no) WHERE NOT is_item
"""


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table, such as ``documents``, ``pages`` or ``conversations``, from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_pii_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key. If it is unset, warn and fall back to a public demo key."""
    key = spark.conf.get(PII_KEY_SETTING, None)
    if not key:
        report(
            f"{PII_KEY_SETTING} is not set. The trial key is public, so anyone can undo these pseudonyms."
        )
    return key or _DEMO_PII_KEY


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score the quality of every document, holding out a fifth of the ids as a test set.

    Documents with a null id are not held out, but are not trained on either, since they match no label.
    """
    is_held_out = coalesce(
        crc32(col("doc_id").cast("string")) % _NUM_FOLDS == 0, lit(False)
    )
    documents = read(spark, data_dir, "documents")
    model = quality_classifier.fit(
        documents, read(spark, data_dir, "labels").where(~is_held_out), label="quality"
    )
    prediction = (col("score") >= threshold).cast("int")
    return quality_classifier.score(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for every document, clean its lines, and flag whether it passes the filters."""
    return quality_rules.clean_lines(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "n_removed_words",
    )


def compute_edit_digests(revisions: DataFrame) -> DataFrame:
    """Compute each text's similarity to its ``edited`` version and, as a baseline, to the next document.

    Expects the output of ``fingerprints.with_neighbours`` plus an ``edited`` column, where null is treated as empty.
    """
    similarity_cols = {
        f"{name}_{other}": metric("fingerprint", f"{other}_fingerprint")
        for name, metric in (
            ("near", fingerprints.resemblance),
            ("contained_in", fingerprints.containment),
        )
        for other in ("edited", "next")
    }
    scored = revisions.withColumn(
        "edited_fingerprint", fingerprints.fingerprint("edited")
    ).withColumns(similarity_cols)
    return scored.select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2(coalesce("edited", lit("")), 256).alias("edited_sha256"),
        *(
            fingerprints.sketch_to_hex(name).alias(name)
            for name in ("fingerprint", "edited_fingerprint")
        ),
        *similarity_cols,
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, shard_count: int = 40
) -> DataFrame:
    """Assign documents to shards of near-equal byte size, keeping identical texts in the same shard.

    The ``law`` column records the sharding strategy, ``bytes``. Unlike sharding by key, it does not define
    where a row moves when a shard is added, so ``grown_shard`` is null. Null text is treated as empty.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    sizes = read(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + _ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("text_hash"),
    )
    sharded = sharding.assign_shards(
        sizes, shard_count, group="text_hash", size="size", order="doc_id"
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = html_extraction.extract_main_text(read(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def source_mix(
    spark: SparkSession, data_dir: str, config: mixing.MixConfig = DEFAULT_MIX
) -> DataFrame:
    """Compute how many copies of each document to sample so that per-source word counts match the weights."""
    sizes = read(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixing.plan_mix(sizes, config, size="size").select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every document with format-preserving pseudonyms."""
    pseudonymized = pii.pseudonymize(
        read(spark, data_dir, "documents"), get_pii_key(spark)
    )
    return pseudonymized.select(
        "doc_id", "text", size("findings").alias("n_findings"), "findings"
    )


def compute_chat_digests(formatted: Conversations) -> DataFrame:
    """Parse the output of ``chat.format_turns`` and hash each conversation's turns and its text under the loss mask."""
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return formatted.transform(chat.read_back).summary(
        n_turns=size("turns").cast("long"),
        turns_sha256=Digest(lines),
        loss_chars=length(array_join("trained", "")).cast("long"),
        loss_sha256=Digest(col("trained")),
        formatted_chars=length("formatted").cast("long"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 512 to 8,192 tokens."""
    return packing.pack_documents(
        read(spark, data_dir, "documents"), packing.Vocabulary.load(tokenizer_path)
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and summarize the matching items.

    ``items_sha256`` is the hash of the matching item ids, sorted as strings and joined with commas.
    """
    overlaps = decontamination.find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def compute_run_digests(documents: DataFrame) -> DataFrame:
    """Count each document's periodic runs, describe the longest, and hash the runs and the collapsed text.

    Ties for the longest run are broken by earliest start, then shortest period. Its four columns are null if
    the document has no runs. ``exponent_milli`` is its number of periods, in thousandths.
    """
    ranked_runs = transform(
        "runs", lambda run: struct((-run["length"]).alias("rank"), run.alias("run"))
    )
    lines = transform(
        "runs",
        lambda run: format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    collapsed = periodic_runs.collapse_runs(documents.select("doc_id", "text"))
    return collapsed.withColumn("longest", array_min(ranked_runs)["run"]).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
        "n_dropped_words",
    )


def compute_repair_digests(
    turns: DataFrame,
    expected: DataFrame | None = None,
    *,
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Count each conversation's defects and return the cost, audit trail and hash of its minimum-cost repair.

    The hash covers the repaired turns as newline-separated ``role:text``. If ``expected`` is given, the result
    has exactly its ``conv_id`` values, and an id with no turns is reported as an empty conversation.
    """
    metric_cols = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    lines = transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"]))
    digests = conversation_repair.repair_conversations(
        turns, part_turns=part_turns
    ).summary(
        **{name: col(name) for name in (*metric_cols, "audit")},
        repaired_sha256=Digest(lines, "\n"),
    )
    if expected is None:
        return digests
    expected_ids = expected.select(col("conv_id").alias("expected")).distinct()
    joined = expected_ids.join(
        digests, col("expected").eqNullSafe(col("conv_id")), "left"
    )
    defaults = dict.fromkeys(metric_cols, 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return (
        joined.drop("conv_id").withColumnRenamed("expected", "conv_id").fillna(defaults)
    )

"""Document quality classifier using a support vector machine with Naive Bayes features (NBSVM).

Binary n-gram features are scaled by their class log-count ratios (Wang and Manning, "Baselines and
bigrams", 2012), and the hinge loss is minimised by dual coordinate descent (Hsieh et al., 2008).
The model is trained on a bounded sample in a single task. Scoring scans every text without a shuffle.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit, xxhash64

from citeflow.llm.columns import apply_text_udf

_BUCKET_BITS = 20
_NUM_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Hold out every Nth example from training to calibrate margins into probabilities.
_CALIBRATION_SHARE = 5

# Map each byte to its word shape class: uppercase, digit or other letter. Punctuation maps to itself.
_WORD_SHAPE_TABLE = np.arange(256, dtype=np.uint8)
_WORD_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_WORD_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")
_WORD_SHAPE_TABLE[ord("a") : ord("z") + 1] = _WORD_SHAPE_TABLE[128:] = ord("a")


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and sample limits for training.

    Attributes:
        max_examples: Maximum number of labelled documents to train on, sampled by id hash.
        max_indicators: Maximum total number of n-gram features in the sample. At 8 bytes each, this
            bounds the memory of the training task regardless of text length.
        smoothing: Additive smoothing applied to each n-gram count in both classes.
        cost: Weight of the hinge loss relative to the regulariser (the SVM ``C`` parameter).
        tolerance: Training converges when no projected gradient exceeds this value.
        max_epochs: Training fails if it has not converged after this many epochs.
    """

    max_examples: int = 10_000
    max_indicators: int = 20_000_000
    smoothing: float = 1.0
    cost: float = 10.0
    tolerance: float = 0.05
    max_epochs: int = 2_000
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier. The number of hash buckets fixes its size at 8 MB."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    intercept: float

    def margin(self, features: np.ndarray) -> float:
        """Return the signed margin relative to the separating hyperplane."""
        return (
            float(self.weights[features] @ _scale_features(features, self.ratios))
            + self.bias
        )

    def probability(self, text: bytes) -> float:
        """Return the probability that the text has label 1."""
        return 0.5 + 0.5 * math.tanh(
            (self.slope * self.margin(_extract_features(text)) + self.intercept) / 2
        )


def fit(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    identifier: str = "doc_id",
    text: str = "text",
    label: str = "label",
) -> QualityModel:
    """Train a classifier on the documents whose id is labelled 0 or 1.

    Null ids, other labels and ids with conflicting labels are ignored. Rows are deduplicated by id, keeping
    the text that sorts first; a null text sorts last and is treated as empty. Long texts are not truncated,
    but are skipped if they would exceed ``max_indicators``. Other columns are ignored regardless of their
    names. With no training examples, as with empty input, the model scores every text 0.5.
    """
    examples_df = _sample_training_examples(
        documents.select(col(identifier).alias("id"), col(text).alias("text")),
        labels.select(
            col(identifier).alias("id"), col(label).cast("int").alias("label")
        ),
        config,
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _fit(_collect_bounded_examples(batches, config), config)
        arrays = {"ratios": model.ratios.tobytes(), "weights": model.weights.tobytes()}
        yield pa.RecordBatch.from_pylist([vars(model) | arrays])

    schema = (
        "ratios binary, weights binary, bias double, slope double, intercept double"
    )
    sample_df = examples_df.repartition(1).sortWithinPartitions("lot")
    for row in sample_df.mapInArrow(fit_partition, schema).collect():
        arrays = {
            name: np.frombuffer(row[name], np.float32) for name in ("ratios", "weights")
        }
        return QualityModel(**(row.asDict() | arrays))
    return _fit([], config)


def score(documents: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add a ``score`` column from 0 to 1, overwriting any existing column of that name.

    The score depends only on the full text, so identical texts score the same. Null is treated as empty.
    """
    return documents.withColumn(
        "score", apply_text_udf(model.probability, text, "double")
    )


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample up to ``max_examples`` rows with columns ``lot`` (seeded id hash), ``label`` and ``indicators``."""
    sampled_labels_df = (
        labels.where(isnotnull("id") & col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where(col("label") == col("highest"))
        .select("id", "label", xxhash64(lit(config.seed), "id").alias("lot"))
        .orderBy("lot")
        .limit(config.max_examples)
    )
    # Partial aggregation reduces each id to one row per task before the shuffle.
    texts_df = (
        documents.join(broadcast(sampled_labels_df), "id")
        .groupBy("lot", "label")
        .agg(F.min("text").alias("text"))
    )
    features = apply_text_udf(
        lambda content: _extract_features(content).tobytes(), "text", "binary"
    )
    return texts_df.select("lot", "label", features.alias("indicators"))


def _extract_features(text: bytes) -> np.ndarray:
    """Return the distinct hash buckets of the text's word n-grams (n <= 2) and word shape n-grams (n <= 3).

    A shape such as ``Aa.`` or ``A!`` also encodes whether the word repeats the previous one. Shapes let
    the model generalise all-caps, symbol and repetition patterns to out-of-vocabulary words.
    """
    word_hashes = _hash_tokens(text.lower().split())
    char_classes = _WORD_SHAPE_TABLE[np.frombuffer(text, np.uint8)]
    is_run_start = np.ones(len(char_classes), bool)
    is_run_start[1:] = char_classes[1:] != char_classes[:-1]
    shape_hashes = _hash_tokens(
        char_classes[is_run_start].tobytes().split()
    ) + np.uint64(1 << 32)
    shape_hashes[1:][word_hashes[1:] == word_hashes[:-1]] += np.uint64(1 << 33)
    ngram_hashes = np.concatenate(
        [*_hash_ngrams(word_hashes, 2), *_hash_ngrams(shape_hashes, 3)]
    )
    buckets = np.sort((ngram_hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32))
    return buckets[np.diff(buckets, prepend=-1) != 0]


def _hash_tokens(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, tokens), np.uint64, len(tokens))


def _hash_ngrams(token_hashes: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    ngram_hashes = token_hashes * _HASH_MULTIPLIER
    yield ngram_hashes
    for offset in range(1, max_n):
        ngram_hashes = (
            (ngram_hashes[:-1] >> np.uint64(7)) ^ token_hashes[offset:]
        ) * _HASH_MULTIPLIER
        yield ngram_hashes


def _scale_features(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Weight features by their log-count ratios and L2-normalise them so that long texts do not dominate."""
    values = ratios[features]
    return values / (math.sqrt(values @ values) or 1.0)


def _collect_bounded_examples(
    batches: Iterable[pa.RecordBatch], config: TrainingConfig
) -> list[tuple[np.ndarray, int]]:
    """Collect the examples that fit within ``max_indicators``, mapping their labels to -1 and 1."""
    examples = []
    remaining_capacity = config.max_indicators
    for batch in batches:
        for label, feature_bytes in zip(batch["label"], batch["indicators"]):
            features = np.frombuffer(feature_bytes.as_py(), np.int32)
            if len(features) <= remaining_capacity:
                examples.append((features, 2 * label.as_py() - 1))
                remaining_capacity -= len(features)
    return examples


def _fit(
    examples: list[tuple[np.ndarray, int]], config: TrainingConfig
) -> QualityModel:
    calibration_set = examples[_CALIBRATION_SHARE - 1 :: _CALIBRATION_SHARE]
    train_set = [
        example for i, example in enumerate(examples, 1) if i % _CALIBRATION_SHARE
    ]
    ratios = _log_count_ratios(train_set, config.smoothing)
    weights, bias = _dual_coordinate_descent(train_set, ratios, config)
    uncalibrated_model = QualityModel(ratios, weights, bias, 1.0, 0.0)
    if len({label for _, label in calibration_set}) < 2:
        calibration_set = examples
    margins = np.array(
        [uncalibrated_model.margin(features) for features, _ in calibration_set]
    )
    slope, intercept = _fit_platt_scaling(
        margins, np.array([label for _, label in calibration_set]) > 0
    )
    return QualityModel(ratios, weights, bias, slope, intercept)


def _log_count_ratios(
    examples: list[tuple[np.ndarray, int]], smoothing: float
) -> np.ndarray:
    """Compute each n-gram's log ratio of positive to negative class frequency, or 0 if it is unseen."""
    counts = {1: np.zeros(_NUM_BUCKETS), -1: np.zeros(_NUM_BUCKETS)}
    for features, label in examples:
        counts[label][features] += 1
    seen = counts[1] + counts[-1] > 0
    pos_counts = counts[1][seen] + smoothing
    neg_counts = counts[-1][seen] + smoothing
    ratios = np.zeros(_NUM_BUCKETS, np.float32)
    ratios[seen] = np.log(
        (pos_counts / pos_counts.sum()) / (neg_counts / neg_counts.sum())
    )
    return ratios


def _dual_coordinate_descent(
    examples: list[tuple[np.ndarray, int]], ratios: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Find the weights and bias that minimise the regularised hinge loss, one dual variable at a time."""
    vectors = [_scale_features(features, ratios) for features, _ in examples]
    weights = np.zeros(_NUM_BUCKETS, np.float32)
    bias = 0.0
    alphas = [0.0] * len(examples)
    rng = np.random.default_rng(config.seed)
    for _ in range(config.max_epochs):
        max_gradient = 0.0
        for index in rng.permutation(len(examples)):
            (features, label), values, old_alpha = (
                examples[index],
                vectors[index],
                alphas[index],
            )
            gradient = label * (float(weights.take(features) @ values) + bias) - 1
            if (old_alpha == 0 and gradient >= 0) or (
                old_alpha == config.cost and gradient <= 0
            ):
                continue
            max_gradient = max(max_gradient, abs(gradient))
            alphas[index] = min(
                max(old_alpha - gradient / (float(values @ values) + 1), 0.0),
                config.cost,
            )
            step = (alphas[index] - old_alpha) * label
            weights[features] += step * values
            bias += step
        if max_gradient <= config.tolerance:
            return weights, bias
    raise RuntimeError(f"The classifier did not converge in {config.max_epochs} epochs")


def _fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept of the sigmoid that maps margins to probabilities (Platt, 1999)."""
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    targets = np.where(is_positive, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    params = np.zeros(2)
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(design_matrix @ params / 2)
        hessian = design_matrix.T @ (
            design_matrix * (probs * (1 - probs))[:, None]
        ) + 0.01 * np.eye(2)
        params -= 0.5 * np.linalg.solve(
            hessian, design_matrix.T @ (probs - targets) + 0.01 * params
        )
    return float(params[0]), float(params[1])

"""Text quality scores from a factorisation machine.

A document's features are its hashed words, buckets of structure statistics
(lengths, shares of symbols, capitals and digits, repetition) and its
recorded size.  The machine gives each feature a weight and a short vector;
two features that occur together add the product of their vectors.  The sum
over all pairs takes time linear in the features, as it is half the squared
sum of the vectors less half the sum of their squares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.text_hashing import byte_slices, word_hashes
from farelake.llm.training_rows import bounded_per_label, in_fold
from farelake.sources.tables import read_table

WORD_SLOTS = 1 << 14
BUCKETS = 16
STATISTICS = 10
FEATURES = WORD_SLOTS + BUCKETS * (STATISTICS + 1)
FACTORS = 8
ROWS_PER_LABEL = 5000
EPOCHS = 3
STEP = 0.08
PENALTY = 2e-5


def _class_table() -> np.ndarray:
    """Which of capitals, digits, symbols, line ends and blanks a byte is."""
    table = np.zeros((5, 256), dtype=np.int64)
    table[0, ord("A"):ord("Z") + 1] = 1
    table[1, ord("0"):ord("9") + 1] = 1
    table[2, [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"-"]] = 1
    table[3, ord("\n")] = 1
    table[4, ord(" ")] = 1
    return table


_CLASSES = _class_table()


def _share_bucket(share: float) -> int:
    return min(BUCKETS - 1, int(BUCKETS * np.sqrt(max(0.0, share))))


def _size_bucket(size: float) -> int:
    return min(BUCKETS - 1, int(np.log2(1 + max(0.0, size))))


def document_features(texts: pa.Array, sizes: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers and values of each text."""
    recorded = sizes.to_pylist()
    row = 0
    for _, data, offsets in byte_slices(texts):
        hashes, firsts = word_hashes(data, offsets)
        slots = (hashes >> np.uint64(50)).astype(np.int64)
        for k in range(len(offsets) - 1):
            content = data[offsets[k]:offsets[k + 1]]
            words = slots[firsts[k]:firsts[k + 1]]
            distinct, counts = np.unique(words, return_counts=True)
            weights = np.log1p(counts)
            norm = np.sqrt(weights @ weights) or 1.0
            n, size = max(1, len(words)), max(1, len(content))
            capitals, digits, symbols, lines, blanks = _CLASSES @ np.bincount(content, minlength=256)
            top = counts.max(initial=0)
            buckets = [
                _size_bucket(len(words)), _size_bucket(size / (lines + 1)), _size_bucket(size / n),
                _share_bucket(capitals / size), _share_bucket(digits / size), _share_bucket(symbols / size),
                _share_bucket(len(distinct) / n), _share_bucket(top / n), _share_bucket(blanks / size), _share_bucket(lines / n),
                # The recorded size may be missing.
                0 if recorded[row] is None else _size_bucket(recorded[row]),
            ]
            places = WORD_SLOTS + BUCKETS * np.arange(STATISTICS + 1) + np.array(buckets)
            yield np.concatenate([distinct, places]), np.concatenate([weights / norm, np.full(STATISTICS + 1, 0.5)])
            row += 1


def interaction_score(features: np.ndarray, values: np.ndarray, bias: float, weights: np.ndarray, factors: np.ndarray) -> tuple[float, np.ndarray]:
    """The machine's score of one document and the sum of its vectors."""
    scaled = factors[features] * values[:, None]
    total = scaled.sum(axis=0)
    return bias + weights[features] @ values + 0.5 * (total @ total - (scaled * scaled).sum()), total


def fit_machine(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and factors by adaptive gradient steps on the log loss."""
    random = np.random.default_rng(11)
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = float(np.log(share / (1 - share)))
    weights, factors = np.zeros(FEATURES), random.normal(0, 0.02, (FEATURES, FACTORS))
    weight_squares, factor_squares = np.full(FEATURES, 1e-2), np.full((FEATURES, FACTORS), 1e-2)
    for _ in range(EPOCHS):
        for k in random.permutation(len(rows)):
            features, values = rows[k]
            score, total = interaction_score(features, values, bias, weights, factors)
            error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[k]
            own = factors[features]
            step = error * values + PENALTY * weights[features]
            weight_squares[features] += step ** 2
            weights[features] -= STEP * step / np.sqrt(weight_squares[features])
            step = error * values[:, None] * (total - own * values[:, None]) + PENALTY * own
            factor_squares[features] += step ** 2
            factors[features] -= STEP * step / np.sqrt(factor_squares[features])
    return bias, weights, factors


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, labels = [], []
    for batch in batches:
        rows += document_features(batch.column("text"), batch.column("size"))
        labels += batch.column("label").to_pylist()
    if rows:
        bias, weights, factors = fit_machine(rows, np.array(labels, dtype=float))
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([[bias], weights, factors.ravel()]).tobytes()])], names=["model"])


def _scored(model):
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = model.value
        if numbers is not None:
            bias, weights, factors = numbers[0], numbers[1:1 + FEATURES], numbers[1 + FEATURES:].reshape(FEATURES, FACTORS)
        for batch in batches:
            if numbers is None:
                scores = np.full(batch.num_rows, 0.5)
            else:
                found = [interaction_score(f, v, bias, weights, factors)[0] for f, v in document_features(batch.column("text"), batch.column("size"))]
                scores = 1 / (1 + np.exp(-np.clip(np.array(found, dtype=float), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return scored


def quality_scores(documents: DataFrame, labelled: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> DataFrame:
    """Score every text between 0 and 1; higher means good quality is likelier.

    ``documents`` has ``doc_id``, ``text`` and the recorded size ``n_chars``;
    ``labelled`` has ``doc_id`` and ``quality`` (1 good, 0 bad; other values
    and NULL are passed over).  About ``rows_per_label`` labelled documents of
    either kind, chosen by a hash of their id, are used for fitting.  NULL and
    empty texts get the score of a text without words.  Without any labelled
    document every score is 0.5.  Returns ``doc_id, score``, a row per row."""
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id"), F.col("text").cast("string").alias("text"), F.col("n_chars").cast("double").alias("size"))
    labels = labelled.where(F.col("quality").isin(0, 1)).select(F.col("doc_id"), F.col("quality").cast("int").alias("label"))
    labels = bounded_per_label(labels, "label", "doc_id", rows_per_label)
    row = (
        rows.join(F.broadcast(labels), "doc_id").select("text", "size", "label").repartition(1)
        .sortWithinPartitions(F.xxhash64("text"), "label").mapInArrow(_fitted, "model binary").collect()
    )
    model = spark.sparkContext.broadcast(np.frombuffer(row[0][0]) if row else None)
    return rows.mapInArrow(_scored(model), f"doc_id {dict(rows.dtypes)['doc_id']}, score double")


def quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt from four fifths of the labelled
    ones: ``doc_id, held_out, score, predicted`` (1 from a score of 0.3)."""
    labels = read_table(spark, data_dir, "labels").where(~in_fold("doc_id", 5, 0))
    scores = quality_scores(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

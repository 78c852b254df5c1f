"""Language identification by sparse multinomial logistic regression.

A text is a vector of hashed character n-grams weighted by TF-IDF.  Document
frequencies come from all training texts.  The weights are learnt from a
bounded sample with follow-the-regularised-leader steps (FTRL-Proximal),
whose L1 penalty keeps most of them zero and whose L2 penalty keeps the rest
small.  A temperature, fitted on sampled texts that the weights have not
seen, turns the scores into probabilities that can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.training_rows import bounded_per_label, in_fold
from farelake.sources.tables import read_table

UNDETERMINED = "und"
FEATURES = 1 << 14
NGRAMS = 3
ROWS_PER_LANGUAGE = 1500
EPOCHS = 2
CALIBRATION_SHARE = 5
#: Character codes are hashed in stretches, so that a long text needs little memory.
STRETCH = 1 << 18


@dataclass(frozen=True)
class Penalties:
    """Step size and elastic-net penalties of the FTRL-Proximal learner."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.002
    l2: float = 0.001


def ngram_counts(text: str) -> np.ndarray:
    """Counts of a text's hashed runs of one to ``NGRAMS`` characters, letters
    in lower case."""
    counts = np.zeros(FEATURES, dtype=np.float32)
    for first in range(0, len(text), STRETCH):
        part = text[first:first + STRETCH + NGRAMS - 1].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), dtype=np.uint32)
        rolling = np.zeros(len(codes), dtype=np.uint32)
        for n in range(1, NGRAMS + 1):
            rolling = rolling[:len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:] + np.uint32(n)
            if not len(rolling):
                break
            slots = (rolling * np.uint32(0x9E3779B1)) >> np.uint32(32 - 14)
            # A run that crosses into the next stretch is counted here only.
            counts += np.bincount(slots[:STRETCH], minlength=FEATURES).astype(np.float32)
    return counts


def _vector(text: str, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(ngram_counts(text)) * idf
    norm = np.sqrt(weighted @ weighted)
    return weighted / norm if norm else weighted


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, documents = np.zeros(FEATURES, dtype=np.int64), 0
    for batch in batches:
        for text in batch.column("text"):
            found += ngram_counts(text.as_py() or "") > 0
            documents += 1
    if documents:
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(-1, FEATURES)), pa.array(np.concatenate([[documents], found]))], names=["feature", "n"])


def _probabilities(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_ftrl(vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, penalties: Penalties) -> np.ndarray:
    """Weights of a multinomial logistic regression, ``FEATURES x classes``,
    from sparse vectors of feature numbers and values."""
    sums = np.zeros((FEATURES, classes))
    squares = np.zeros((FEATURES, classes))

    def weights(rows) -> np.ndarray:
        z, n = sums[rows], squares[rows]
        shrunk = -(z - np.sign(z) * penalties.l1) / ((penalties.beta + np.sqrt(n)) / penalties.alpha + penalties.l2)
        return np.where(np.abs(z) > penalties.l1, shrunk, 0.0)

    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for k in order.permutation(len(vectors)):
            features, values = vectors[k]
            current = weights(features)
            error = _probabilities(values @ current)
            error[labels[k]] -= 1
            gradient = np.outer(values, error)
            before = squares[features]
            after = before + gradient ** 2
            sums[features] += gradient - (np.sqrt(after) - np.sqrt(before)) / penalties.alpha * current
            squares[features] = after
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which held-back labels are likeliest."""
    def loss(temperature: float) -> float:
        chosen = _probabilities(scores / temperature)[np.arange(len(labels)), labels]
        return -np.log(np.maximum(chosen, 1e-12)).mean()

    return min(np.geomspace(0.05, 5, 60), key=loss) if len(labels) else 1.0


def _fitted(idf: np.ndarray, languages: list[str], penalties: Penalties):
    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, labels, later = [], [], []
        for batch in batches:
            for text, language, held_back in zip(*(batch.column(c).to_pylist() for c in ("text", "lang", "held_back"))):
                vector = _vector(text, idf)
                features = np.flatnonzero(vector)
                vectors.append((features, vector[features].astype(float)))
                labels.append(languages.index(language))
                later.append(held_back)
        if not vectors:
            return
        labels, later = np.array(labels), np.array(later)
        weights = fit_ftrl([v for v, h in zip(vectors, later) if not h], labels[~later], len(languages), penalties)
        scores = np.array([v @ weights[f] for (f, v), h in zip(vectors, later) if h]).reshape(-1, len(languages))
        temperature = fit_temperature(scores, labels[later])
        yield pa.RecordBatch.from_arrays([pa.array([(weights / temperature).astype(np.float32).tobytes()])], names=["weights"])

    return fitted


def _predicted(model):
    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, languages, weights = model.value
        for batch in batches:
            found, scores = [], []
            for text, lettered in zip(batch.column("text"), batch.column("lettered").to_pylist()):
                if not lettered or weights is None:
                    found.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                chances = _probabilities(_vector(text.as_py(), idf) @ weights)
                best = int(np.argmax(chances))
                found.append(languages[best])
                scores.append(float(chances[best]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in batch.schema.names if c not in ("text", "lettered")), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                names=[*(c for c in batch.schema.names if c not in ("text", "lettered")), "lang_pred", "score"])

    return predicted


class LanguageModel:
    """A fitted model; ``predict`` applies it to any table of texts."""

    def __init__(self, training: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE, penalties: Penalties = Penalties()):
        """Learn from the rows of ``training`` (``doc_id``, ``text``, ``lang``)
        that have a text and a language.  All of them count for document
        frequencies; about ``rows_per_language`` of each language, chosen by a
        hash of ``doc_id``, are used to fit the weights.  Without any such
        row, every prediction is ``und``."""
        spark = training.sparkSession
        training = training.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
        frequencies = {r[0]: r[1] for r in training.select("text").mapInArrow(_document_frequencies, "feature long, n long").groupBy("feature").sum("n").collect()}
        documents = frequencies.pop(-1, 0)
        idf = np.array([np.log((1 + documents) / (1 + frequencies.get(k, 0))) + 1 for k in range(FEATURES)], dtype=np.float32)
        sample = bounded_per_label(training, "lang", "doc_id", rows_per_language)
        languages = sorted(r[0] for r in training.select("lang").distinct().collect())
        held_back = F.pmod(F.xxhash64("doc_id", F.lit("temperature")), F.lit(CALIBRATION_SHARE)) == 0
        row = (
            sample.select("text", "lang", held_back.alias("held_back")).repartition(1)
            .sortWithinPartitions(F.xxhash64("text")).mapInArrow(_fitted(idf, languages, penalties), "weights binary").collect()
        )
        weights = np.frombuffer(row[0][0], dtype=np.float32).reshape(FEATURES, -1) if row else None
        self.languages = languages
        self._shared = spark.sparkContext.broadcast((idf, languages, weights))

    def predict(self, documents: DataFrame, *keep: Column | str) -> DataFrame:
        """``keep`` columns and, from ``text`` alone, ``lang_pred`` and its
        calibrated probability ``score``.  A text that is NULL or has no
        letter is ``und`` with score 0."""
        text = F.col("text").cast("string")
        rows = documents.select(*keep, text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
        kept = rows.drop("text", "lettered").schema
        fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
        return rows.mapInArrow(_predicted(self._shared), f"{fields}lang_pred string, score double")


def language_id_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them:
    ``doc_id, held_out, lang_pred, score``."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    return LanguageModel(documents.where(~held_out)).predict(documents, "doc_id", held_out.alias("held_out"))

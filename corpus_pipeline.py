"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes the documents that the stage before it left, and its result
is written as Parquet before the next one reads it.  All but the last return
the columns of ``documents``.  A stage can be run again from its written
input, and none needs more than the shared folder and the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.decontamination import contamination
from farelake.llm.language_id import UNDETERMINED, LanguageModel
from farelake.llm.line_dedup import remove_boilerplate
from farelake.llm.near_duplicates import near_duplicates
from farelake.llm.packing import packed_sequences
from farelake.session import RunTables
from farelake.sources.tables import read_table

#: A best guess below this probability means that no known language fits.
MIN_LANGUAGE_SCORE = 0.3
#: Up to this many document ids (16 MB) are broadcast to leave documents out.
BROADCAST_IDS = 1_000_000


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id is not among ``rejected``."""
    rejected = RunTables(docs.sparkSession, "rejected").save(rejected.select("doc_id").distinct())
    return docs.join(F.broadcast(rejected) if rejected.count() <= BROADCAST_IDS else rejected, "doc_id", "left_anti").select(*docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit no language known
    from the ``lang`` column; the rest stay as they are."""
    predicted = LanguageModel(docs).predict(docs, F.struct("*").alias("row"))
    return predicted.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("row.*")


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take boilerplate lines out of the texts.  A document that consists of
    nothing else stays whole: its lines may be kept in different documents,
    and if it is a copy, the search for near copies finds it."""
    cleaned = remove_boilerplate(docs, spare_whole=True)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    return _without(docs, contamination(docs, read_table(spark, sf_dir, "benchmark")).where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table: where each piece of each
    document that is left stands in the training sequences."""
    tables = RunTables(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = tables.save(stage(spark, docs, sf_dir))
    return docs

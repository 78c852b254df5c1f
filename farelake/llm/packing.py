"""Pack tokenised documents into training sequences by vector best fit."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.text_hashing import SLICE_BYTES, byte_slices, segment_hashes, word_ranges
from farelake.session import RunTables
from farelake.sources.tables import read_table

#: A group of pieces packed together holds about this many full sequences, so
#: that the one left half empty per group hardly counts.
GROUP_SEQUENCES = 4096
GROUP_PIECES = 400_000
#: A Python process keeps the ids of up to two to this many words in flat arrays,
#: 25 bytes a word, if they have no more bytes and ids than these.
TABLE_BITS = 20
TABLE_BYTES = 64
TABLE_IDS = 4
#: Parts of words, and words of very long texts, are kept as text; as many again
#: are kept until so many new ones have come.
CACHED_WORDS = 50_000


@dataclass(frozen=True)
class Capacities:
    """What one sequence may hold, and how much each measure weighs in the
    choice of a sequence.  The attention cost of a sequence is the sum of its
    documents' squared lengths."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention], dtype=float)


def vector_best_fit(lengths: np.ndarray, capacities: Capacities, rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Put pieces into bins; returns each piece's bin and its offset there.

    Pieces come longest first.  Of the open bins whose residual capacities
    hold the piece in every measure, ``norm`` takes the one that is left with
    the smallest weighted residual, ``dot`` the one whose residual has the
    largest weighted dot product with the piece.  Ties go to the older bin."""
    full, weights = capacities.vector(), np.array(capacities.weights)
    n = len(lengths)
    bins, offsets = np.empty(n, dtype=np.int64), np.empty(n, dtype=np.int64)
    room = np.zeros((3, 1024))
    used = 0
    for i in np.argsort(-lengths, kind="stable"):
        piece = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        if (piece > full).any():
            raise ValueError(f"a piece of {lengths[i]} tokens exceeds the capacities of an empty sequence")
        open_rooms = room[:, :used]
        fits = (open_rooms[0] >= piece[0]) & (open_rooms[1] >= 1) & (open_rooms[2] >= piece[2])
        candidates = np.flatnonzero(fits)
        if len(candidates):
            rest = open_rooms[:, candidates]
            if rule == "norm":
                score = weights @ ((rest - piece[:, None]) / full[:, None]) ** 2
            else:
                score = -((weights * piece / full ** 2) @ rest)
            chosen = candidates[np.argmin(score)]
        else:
            if used == room.shape[1]:
                room = np.concatenate([room, np.zeros_like(room)], axis=1)
            chosen = used
            room[:, chosen] = full
            used += 1
        bins[i], offsets[i] = chosen, capacities.tokens - int(room[0, chosen])
        room[:, chosen] -= piece
    return bins, offsets


#: Where a letter or digit meets an ASCII symbol other than an apostrophe; the
#: tokenizer always splits there.
_SYMBOL = r"[!-&(-/:-@\[-`{-~]"
_SEAM = re.compile(rf"(?<=[^\W_])(?={_SYMBOL})|(?<={_SYMBOL})(?=[^\W_])")


class _WordIds(dict):
    """Token ids by word.  The tokenizer drops white space and never merges
    across it, so a text's ids are those of its words in turn.  A word that is
    new is put together from its parts where it can be, since many new words
    only add symbols to known ones.  Words not seen for long are forgotten."""

    def __init__(self, tokenizer, cached_words: int = CACHED_WORDS):
        super().__init__()
        self.tokenizer = tokenizer
        self.cached_words = cached_words
        self.older: dict[str, bytes] = {}
        # Whether lower-case ASCII words reach the tokenizer's model unchanged.
        known = "thequickbrownfoxjumpsoverthelazydog"
        self.plain = [t.id for t in tokenizer.model.tokenize(known)] == tokenizer.encode(known, add_special_tokens=False).ids

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encoded(word)
        self[word] = ids
        return ids

    def encoded(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            if not word.islower():
                return self[word.lower()]
            if self.plain:
                return np.array([t.id for t in self.tokenizer.model.tokenize(word)], dtype="<u4").tobytes()
        # Apostrophes and the names of special tokens hold across seams, and
        # the lower case of one letter ends with a mark that counts as a symbol.
        elif "'" not in word and "<|" not in word and "\u0130" not in word:
            parts = _SEAM.split(word)
            if len(parts) > 1:
                return b"".join([self[part] for part in parts])
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def forget_old(self) -> None:
        if len(self) > self.cached_words:
            self.older = dict(self)
            self.clear()

    def of_text(self, text: str) -> bytes:
        self.forget_old()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``[start, start + length)`` in turn."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


class _WordTable:
    """Token ids of many words in little memory.  A word's hash names its only
    place in the table, where it replaces the word that was there before."""

    def __init__(self, words: _WordIds, bits: int = TABLE_BITS):
        self.words = words
        self.shift = np.uint64(64 - bits)
        self.hashes = np.zeros(1 << bits, dtype=np.uint64)
        self.lengths = np.zeros(1 << bits, dtype=np.uint8)
        self.ids = np.zeros(TABLE_IDS << bits, dtype="<u4")

    def of_texts(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; a NULL has none."""
        for _, data, offsets in byte_slices(texts):
            if len(data) > SLICE_BYTES:
                # One long text: arrays over all of its bytes would be large.
                yield self.words.of_text(data.tobytes().decode())
                continue
            starts, ends = word_ranges((data != 0x20) & (data != 0x0A), offsets)
            ids, lengths = self._of_words(data, starts, ends)
            bounds = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, offsets)]
            for first, last in zip(bounds[:-1], bounds[1:]):
                yield ids[first:last].tobytes()

    def _of_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in turn, and how many each word has."""
        hashes = segment_hashes(data, starts, ends)
        long = ends - starts > TABLE_BYTES
        hashes[long] = starts[long]
        hashes, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        places = (hashes >> self.shift).astype(np.int64)
        short = ~long[first]
        known = short & (self.hashes[places] == hashes)
        new = np.flatnonzero(~known)
        self.words.forget_old()
        spelt = data.tobytes()
        found = [self.words.encoded(spelt[start:end].decode()) for start, end in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]

        lengths = self.lengths[places].astype(np.int64)
        lengths[new] = [len(ids) // 4 for ids in found]
        old_ids = self.ids[_ranges(places[known] * TABLE_IDS, lengths[known])]
        ids = np.concatenate([old_ids, np.frombuffer(b"".join(found), dtype="<u4")])
        begins = np.empty(len(hashes), dtype=np.int64)
        begins[known] = np.cumsum(lengths[known]) - lengths[known]
        begins[new] = len(old_ids) + np.cumsum(lengths[new]) - lengths[new]

        kept = new[short[new] & (lengths[new] <= TABLE_IDS)]
        kept = kept[np.unique(places[kept], return_index=True)[1]]
        self.hashes[places[kept]] = hashes[kept]
        self.lengths[places[kept]] = lengths[kept]
        self.ids[_ranges(places[kept] * TABLE_IDS, lengths[kept])] = ids[_ranges(begins[kept], lengths[kept])]
        return ids[_ranges(begins[word], lengths[word])], lengths[word]


#: The words that this Python process knows, kept from task to task.
_known_words: dict[int, _WordTable] = {}


def _words_of(tokenizer_json: str) -> _WordTable:
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _known_words:
        from tokenizers import Tokenizer

        _known_words.clear()
        _known_words[key] = _WordTable(_WordIds(Tokenizer.from_str(tokenizer_json)))
    return _known_words[key]


def _pieces(tokenizer_json, capacity: int, end_id: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words_of(tokenizer_json.value)
        for batch in batches:
            doc_ids, numbers, starts, lengths, sums = [], [], [], [], []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), words.of_texts(batch.column("text"))):
                ids += end
                for number, start in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[start:start + 4 * capacity]
                    doc_ids.append(doc_id)
                    numbers.append(number)
                    starts.append(start // 4)
                    lengths.append(len(piece) // 4)
                    sums.append(zlib.crc32(piece))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(numbers, pa.int32()), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return pieces


def packed_sequences(documents: DataFrame, tokenizer_file: str, capacities: Capacities = Capacities(),
                     rule: str = "norm", end_id: int = 0) -> DataFrame:
    """Tokenise documents and pack them into as few sequences as possible.

    ``tokenizer_file`` is a tokenizer of the ``tokenizers`` library that drops
    white space.  A document is its text's ids and ``end_id``; a NULL or empty
    text is ``end_id`` alone.  Only documents longer than a sequence are cut,
    into pieces of full length and a rest.  Needs ``doc_id`` and ``text``;
    other columns are not read, and repeated rows are packed each on its own.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset`` (its place
    there, without gaps).

    Pieces are dealt evenly into groups of a bounded number of tokens and
    pieces, and each group is packed by one task."""
    spark = documents.sparkSession
    tables = RunTables(spark, "packing")
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = spark.sparkContext.broadcast(file.read())
    pieces = tables.save(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(_pieces(tokenizer_json, capacities.tokens, end_id),
                    "doc_id long, piece int, start long, length long, ids_crc32 long")
    )
    n, tokens = pieces.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    groups = max(1, -(-tokens // (capacities.tokens * GROUP_SEQUENCES)), -(-n // GROUP_PIECES))

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        bins, offsets = vector_best_fit(group["length"].to_numpy(), capacities, rule)
        return group.drop(columns="part").assign(sequence_id=group["part"].to_numpy() * (1 << 32) + bins, offset=offsets)

    return (
        pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
        .groupBy("part").applyInPandas(packed, f"{', '.join(f'{n} {t}' for n, t in pieces.dtypes)}, sequence_id long, offset long")
    )


def packed_sequences_query(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packed_sequences(read_table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))

"""Group misspelt and variant words with the word that they stand for.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Such words have almost the same letters: counted by groups of
letters, one word may have one more somewhere, and the other one more
elsewhere.  Words are therefore kept in a trie of these counts, one group a
level.  A depth-first search walks pairs of branches and spends at most one
surplus and one deficit on the way; only words of leaves that meet this way
are compared, by the half of their letters that near words must share.

The counts of the first levels deal the words out over tasks.  A word goes to
the part of its own counts and to those with one letter less, so that any two
near words meet in exactly one part: that of what both have.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.session import RunTables

#: Letters counted together, about equally frequent; all others are the last group.
LETTER_GROUPS = ("e", "t", "n", "i", "h", "o", "r", "s", "a", "ld", "cum", "gp", "b")
LEVELS = len(LETTER_GROUPS) + 1
#: A part holds about this many words of its own counts at most, as long as
#: there are levels left to split it by.
PART_WORDS = 5_000
#: Different words that a task counts before it hands the counts on.
COUNTED_WORDS = 400_000

_NEAR_SCHEMA = "word string, n_near long, n long, form string"


def _word_counts(min_length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    words = re.compile(f"[a-zÀ-ÿ]{{{min_length},}}")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                # Bytes know only the lower case of A-Z.
                found.update(words.findall((text.as_py() or "").encode().lower().decode()))
                if len(found) > COUNTED_WORDS:
                    yield counted()
                    found.clear()
        yield counted()

    return counts


def word_counts(texts: DataFrame, min_length: int) -> DataFrame:
    """``word, n``: how often each word of ``min_length`` letters or more
    occurs in the column ``text``.  Words are runs of the letters of A-Z and
    of the Latin-1 supplement, with A-Z in lower case."""
    return texts.select(F.col("text").cast("string").alias("text")).mapInArrow(_word_counts(min_length), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _one_edit_apart(one: str, other: str) -> bool:
    """For different words whose lengths differ by one letter at most."""
    if len(one) > len(other):
        one, other = other, one
    k = 0
    for a, b in zip(one, other):
        if a != b:
            break
        k += 1
    return one[k + (len(one) == len(other)):] == other[k + 1:]


def _trie(rows: Iterator[int], counts: list[tuple[int, ...]]) -> dict:
    root: dict = {}
    for row in rows:
        node = root
        for count in counts[row][:-1]:
            node = node.setdefault(count, {})
        node.setdefault(counts[row][-1], []).append(row)
    return root


def _meeting_leaves(one: dict, other: dict, levels: int, one_spare: int, other_spare: int) -> Iterator[tuple[list[int], list[int]]]:
    """Leaves of two tries whose counts differ by no more than the letters
    that each side may have beyond the other.  A trie searched against itself
    gives each pair of leaves once."""
    waiting = [(one, other, levels, one_spare, other_spare)]
    while waiting:
        one, other, levels, one_spare, other_spare = waiting.pop()
        if not levels:
            yield one, other
            continue
        for count, branch in one.items():
            for other_count in range(count if one is other else count - one_spare, count + other_spare + 1):
                match = other.get(other_count)
                if match is not None:
                    waiting.append((branch, match, levels - 1, one_spare - (count > other_count), other_spare - (other_count > count)))


class _Verifier:
    """Near words of two leaves.  All words of a leaf are equally long."""

    def __init__(self, words: list[str]):
        self.words = words
        self.halves: dict[tuple[int, int], tuple[dict, dict]] = {}

    def _by_half(self, leaf: list[int], length: int) -> tuple[dict[str, list[int]], dict[str, list[int]]]:
        found = self.halves.get((leaf[0], length))
        if found is None:
            found = self.halves[leaf[0], length] = {}, {}
            for row in leaf:
                found[0].setdefault(self.words[row][:length // 2], []).append(row)
                found[1].setdefault(self.words[row][length // 2 - length:], []).append(row)
        return found

    def pairs(self, one: list[int], other: list[int]) -> Iterator[tuple[int, int]]:
        """Near words have their first or their last half in common, counted
        by the shorter word's length."""
        if len(one) > len(other):
            one, other = other, one
        length = min(len(self.words[one[0]]), len(self.words[other[0]]))
        first_halves, last_halves = self._by_half(other, length)
        for row in one:
            word = self.words[row]
            first = word[:length // 2]
            for match in first_halves.get(first, ()):
                if (one is not other or row < match) and _one_edit_apart(word, self.words[match]):
                    yield row, match
            for match in last_halves.get(word[length // 2 - length:], ()):
                if (one is not other or row < match) and not self.words[match].startswith(first) and _one_edit_apart(word, self.words[match]):
                    yield row, match


def _near_in_part(part: pa.Table) -> pa.Table:
    words, n, given, counts = (part.column(c).to_pylist() for c in ("word", "n", "given", "counts"))
    counts = [tuple(c) for c in counts]
    levels = len(counts[0])
    whole = _trie((row for row, g in enumerate(given) if not g), counts)
    reduced = _trie((row for row, g in enumerate(given) if g), counts)
    verifier = _Verifier(words)
    near: dict[int, list] = {}

    def note(row: int, other: int) -> None:
        found = near.setdefault(row, [0, (0, "")])
        found[0] += 1
        found[1] = min(found[1], (-n[other], words[other]))

    # A word that gave a letter away in the first levels has its surplus spent.
    for one, other, spare, other_spare in ((whole, whole, 1, 1), (whole, reduced, 1, 0), (reduced, reduced, 0, 0)):
        for leaf, other_leaf in _meeting_leaves(one, other, levels, spare, other_spare):
            for row, match in verifier.pairs(leaf, other_leaf):
                # Words that gave the same letter away have met where they still had it.
                if not given[row] or given[row] != given[match]:
                    note(row, match)
                    note(match, row)
    return pa.table({
        "word": pa.array([words[row] for row in near], pa.string()), "n_near": pa.array([f[0] for f in near.values()], pa.int64()),
        "n": pa.array([-f[1][0] for f in near.values()], pa.int64()), "form": pa.array([f[1][1] for f in near.values()], pa.string())})


def _near_words(words: DataFrame) -> DataFrame:
    """``word, n_near`` and its most frequent near word as ``n, form``, for
    the rows ``word, n, counts`` of different words."""
    for depth in range(3, LEVELS):
        largest = words.groupBy(F.slice("counts", 1, depth)).count().agg(F.max("count")).first()[0] or 0
        if largest <= PART_WORDS:
            break
    top = [F.col("counts")[level] for level in range(depth)]
    parts = F.array(
        F.struct(F.lit(0).alias("given"), F.concat_ws(",", *top).alias("part")),
        *(F.when(top[k] > 0, F.struct(F.lit(k + 1).alias("given"), F.concat_ws(",", *(c - int(j == k) for j, c in enumerate(top))).alias("part"))) for k in range(depth)))
    dealt = words.select("word", "n", F.slice("counts", depth + 1, LEVELS).alias("counts"), F.inline(F.array_compact(parts)))
    near = dealt.groupBy("part").applyInArrow(_near_in_part, _NEAR_SCHEMA)
    best = F.min(F.struct((-F.col("n")).alias("n"), "form"))
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.n")).alias("form_n"), F.col("best.form").alias("form"))


def spelling_variants(documents: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """The words of all texts, each with the word that it is a variant of.

    Needs ``text``; other columns are not read, and repeated rows count each.
    NULL and empty texts have no words.  Words are runs of the letters of A-Z
    and of the Latin-1 supplement, with A-Z in lower case, of ``min_length``
    letters and ``min_count`` occurrences or more.

    Returns per word: ``word``; ``form``, its most frequent near word (ties:
    the first in code-point order) if that occurs ``ratio`` times as often at
    least, else NULL; ``root``, the last word that forms lead to, or the word
    itself; ``n``, its occurrences; ``n_near``, how many near words there are;
    and ``form_n``, the form's occurrences.  ``ratio`` must be 2 or more."""
    tables = RunTables(documents.sparkSession, "spelling")
    words = word_counts(documents, min_length).where(F.col("n") >= min_count)
    in_groups = [F.length("word") - F.length(F.translate("word", group, "")) for group in LETTER_GROUPS]
    others = F.length(F.translate("word", "".join(LETTER_GROUPS), ""))
    words = tables.save(words.withColumn("counts", F.array(*in_groups, others)))
    accepted = F.col("form_n") >= ratio * F.col("n")
    found = tables.save(words.join(_near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(accepted, F.col("form")).alias("form"), F.when(accepted, F.col("form_n")).alias("form_n")))

    # Each round doubles the way to the root; a form is more frequent than its word, so ways end.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    moving = True
    while moving:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = tables.save(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        moving = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

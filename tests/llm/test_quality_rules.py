"""Measures of texts against plain Python, and limits that follow the group."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np

from farelake.llm.quality_rules import apply_quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, kept string"


def measured(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
    places = defaultdict(list)
    for k in range(len(words) - 7):
        places[tuple(words[k:k + 8])].append(k)
    repeated = {k + j for found in places.values() if len(found) > 1 for k in found for j in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_measures_match_plain_python(spark):
    random = np.random.default_rng(2)
    words = [f"w{k}" for k in range(300)] + ["é😀", "a|b", "##", "\x1c\x85", " ", " x"]
    texts = [None, "", " \t\n", "one", "\n\n a \n a\na \r\na\n", "a " * 8, "a " * 9, "a " * 500, "z" * 100_000]
    for n in (7, 8, 16, 40, 400):
        some = random.choice(words, n).tolist()
        texts += [" ".join(some), "\n".join([" ".join(some[:12])] * 3 + some), " \x0b".join(some + ["x"] + some[:9] + some[3:12])]
    rows = [(k, t, None if k % 3 else "xx", None if k % 2 else "s", "", "") for k, t in enumerate(texts)] + [(3, "one", "xx", "s", "", "")]
    found = apply_quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"], *r[1:7]) for r in found) == sorted((k, *measured(t)) for k, t, *_ in rows)
    assert not any(r["kept"] and r["base_failed"] for r in found)
    for none in (rows[:0], rows[:2]):
        assert apply_quality_rules(spark.createDataFrame(none, SCHEMA)).where("not kept").count() == len(none)


def test_limits_follow_language_and_source(spark):
    """Invented texts.  One source writes tables, whose bars are usual there
    and nowhere else; a small source is judged like its language."""
    random = np.random.default_rng(4)

    def text(between):
        return between.join("".join(random.choice(list("abcdefgh"), random.integers(3, 7))) for _ in range(80))

    rows = [(text(" | "), "xx", "tables") for _ in range(600)] + [(text(" "), "xx", "prose") for _ in range(2400)]
    rows += [(text(" "), None, None) for _ in range(600)]
    odd = [(text(" | "), "xx", "prose"), (text(" | "), "xx", "small"), (text(" | "), "yy", "tables"), (text(" | "), None, None), (text(" & | # "), "xx", "tables")]
    fine = [(text(" "), "xx", "small"), (text(" "), "yy", "small"), (text(" | "), "xx", "tables"), (text(" "), None, None)]
    table = spark.createDataFrame([(k, *r, "", "") for k, r in enumerate(rows + odd + fine)], SCHEMA)
    kept = {r["doc_id"] for r in apply_quality_rules(table).where("kept").collect()}
    assert kept == set(range(len(rows))) | set(range(len(rows) + len(odd), len(rows) + len(odd) + len(fine)))

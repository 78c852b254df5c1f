"""Near words, forms and roots against all pairs of words."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from farelake.llm import spelling_variants as S


def near_to(word, letters):
    for k in range(len(word) + 1):
        yield from (word[:k] + c + word[k:] for c in letters)
        yield from (word[:k] + c + word[k + 1:] for c in letters if k < len(word))
        yield word[:k] + word[k + 1:]


def variants_by_edits(texts):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    letters = set("".join(counts))
    near = {w: {x for x in near_to(w, letters) if x in counts and x != w} for w in counts}
    forms = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= 10 * n else None

    def root(w):
        return root(forms[w]) if forms[w] else w

    return sorted((w, forms[w] or "", root(w), n, len(near[w]), counts.get(forms[w], 0)) for w, n in counts.items())


@pytest.mark.parametrize("part_words", [5_000, 3])
def test_variants_match_all_edits(spark, monkeypatch, part_words):
    """Invented words of few letters, so that many are near and many are made
    of the same letters; a chain of forms; one word in a third of the text."""
    monkeypatch.setattr(S, "PART_WORDS", part_words)
    random = np.random.default_rng(1)
    words = ["".join(random.choice(list("enthzé"), random.integers(6, 10))) for _ in range(500)]
    words += [w[:k] + w[k + 1:] for w in words for k in random.integers(0, len(w), 3)] + [w[:3] + "b" + w[3:] for w in words[:200]]
    texts = [" ".join(random.choice(words, 60)) for _ in range(150)]
    texts += ["anchorage " * 2000, "anchorge " * 150, "anchrge-" * 3, "anchrge anchrgeanchrge", "achorage ancorage " * 12]
    texts += [None, "", "1234567 _______ ÐÐÐÐÐÐÐ", "ANCHORAGE ÉTRANGE éTRANGE Étrange", "abcdefg" * 3000, "abcdefg" * 3000]
    rows = [(t, "x", 1) for t in texts] + [(texts[0], "x", 1)]
    found = S.spelling_variants(spark.createDataFrame(rows, "text string, word string, n int").repartition(5))
    got = sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in found.collect())
    assert got == variants_by_edits([t for t, _, _ in rows])
    assert any(form not in ("", root) for _, form, root, *_ in got)


def test_no_words(spark):
    assert S.spelling_variants(spark.createDataFrame([(None,), ("short",)], "text string")).count() == 0
    assert S.spelling_variants(spark.createDataFrame([], "text string")).count() == 0

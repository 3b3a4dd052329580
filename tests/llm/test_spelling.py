"""Spelling groups against brute force; the words are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from rdfloom.llm.spelling import group_spellings, spell_counts


def _distance_is_one(a: str, b: str) -> bool:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1] == 1


def _expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {a: [b for b in counts if abs(len(a) - len(b)) < 2 and _distance_is_one(a, b)] for a in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    found = {}
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = (forms[word], root, counts[word], len(near[word]), counts.get(forms[word]))
    return found


@pytest.mark.parametrize("cell_limit", [50_000, 8])
def test_groups_equal_brute_force(spark, cell_limit):
    rng = random.Random(2)
    words = {"".join(rng.choices("abé", k=rng.randint(4, 7))) for _ in range(350)}
    words |= {"international", "internatonal", "internationall", "xnternational", "internationax", "aaaaa" * 40, "aaaaa" * 40 + "a"}
    counts = {w: 2 ** rng.randint(0, 9) + 2 for w in words}  # ties, and chains of forms
    got = group_spellings(spark.createDataFrame([*counts.items()], "word string, n long"), cell_limit)
    assert {r.word: tuple(r)[1:] for r in got.collect()} == _expected(counts)


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", "Größe GRÖSSE größe, größen-Größe", "abcde1abcde_ABCDE abcd " * 5000, "ÉCOLE École école", "wordāword words words words"]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    want = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= 5)
    assert {r.word: r.n for r in spell_counts(docs).collect()} == {w: n for w, n in want.items() if n >= 3}
    assert group_spellings(spell_counts(docs.limit(0))).count() == 0
    with pytest.raises(ValueError):
        spell_counts(docs, least_letters=3)

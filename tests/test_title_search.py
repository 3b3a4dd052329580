"""Titles found in spite of typing errors, against comparing every term with every title."""

from __future__ import annotations

import random

import pytest

from rdfloom.plans.title_search import search_pages, similar_titles


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _fold(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_search_equals_comparing_all(spark, edits):
    rng = random.Random(edits)
    letters = "aAbÉé😀 \\"
    titles = {"", "a", "b", "É", "ab", "List of a", "List of b"} | {"".join(rng.choices(letters, k=rng.randrange(14))) for _ in range(150)}
    terms = {"", "x", "LIST OF A"}
    for title in sorted(titles):
        word = list(title)
        for _ in range(rng.randrange(edits + 2)):
            at = rng.randrange(len(word) + 1)
            word[at : at + rng.randrange(2)] = rng.choices(letters, k=rng.randrange(2))
        terms.add("".join(word))
    want = {(s, t, d) for s in terms for t in titles if (d := _edits(_fold(s), _fold(t))) <= edits}
    asked = spark.createDataFrame([(t,) for t in [*terms, *terms, None]], "term string")
    named = spark.createDataFrame([(t,) for t in [*titles, *titles, None]], "title string")
    got = [tuple(r) for r in similar_titles(asked, named, edits=edits).collect()]
    assert len(got) == len(want) and set(got) == want


def test_long_titles_and_pages_that_share_one(spark):
    long = "very long title " * 400
    pages = spark.createDataFrame([("p1", "Same"), ("p2", "Same"), ("p3", long), ("p4", None)], "dbpedia string, title string")
    terms = spark.createDataFrame([("sme",), ("x" + long[:3000] + long[3001:],)], "term string")
    got = {(r.dbpedia, r.edits) for r in search_pages(terms, pages).collect()}
    assert got == {("p1", 1), ("p2", 1), ("p3", 2)}
    assert search_pages(terms.limit(0), pages).count() == 0

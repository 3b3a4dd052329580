"""Runs of repeated words against brute force; the texts are made up for the test."""

from __future__ import annotations

import hashlib
import random

from rdfloom.llm.periodic_runs import periodic_runs, summarise_runs

SCHEMA = "doc_id long, text string, runs string, collapsed int, length int"


def _texts() -> list[str | None]:
    rng = random.Random(4)
    texts = [None, "", " \t\n ", "one", "same " * 23, "same " * 24, "a b " * 12, "é x " * 30, "a b c d e f g h i " * 3]
    for size in [40, 60, 90, 200, 300, 25_000] * 6:
        words = [str(rng.randrange(rng.choice([2, 3, 500]))) for _ in range(size)]
        for _ in range(3):  # runs that overlap, touch and hold smaller ones
            at, period = rng.randrange(size), rng.randint(1, 40)
            for i in range(at, min(size, at + rng.randint(20, 160))):
                words[i] = words[at + (i - at) % period]
        texts.append(rng.choice(" \n\t").join(words))
    words = [str(rng.randrange(9000)) for _ in range(7000)]
    return [*texts, " ".join(words * 3 + words[:100])]


def _brute_force(words: list[bytes], longest: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, min(len(words) // 3, longest) + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(24, 3 * period):
                found.setdefault((start, i - start + period), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: r for r in periodic_runs(docs).collect()}
    summary = {r.doc_id: r for r in summarise_runs(periodic_runs(docs)).collect()}
    assert len(got) == len(summary) == len(texts)
    for i, text in enumerate(texts[:-1]):
        words = (text or "").encode().split()
        runs = _brute_force(words, 60)
        assert [tuple(r) for r in got[i].runs] == runs
        repeated = {k for start, length, period in runs for k in range(start + period, start + length)}
        rest = b" ".join(w for k, w in enumerate(words) if k not in repeated)
        assert got[i].collapsed.encode() == rest
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        most = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert tuple(summary[i]) == (
            i, len(runs), *(most or (None,) * 3), 1000 * most[1] // most[2] if most else None,
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(rest).hexdigest(),
        )
    assert [tuple(r) for r in got[len(texts) - 1].runs] == [(0, 21_100, 7000)]


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a b " * 20, None, None, None)] * 2 + [(None, None, None, None, None)]
    got = periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, len(r.runs), r.collapsed) for r in got) == [(0, 0, ""), (1, 1, "a b"), (1, 1, "a b")]
    assert summarise_runs(periodic_runs(spark.createDataFrame([], SCHEMA))).count() == 0

"""Passages of a text that repeat themselves over and over, and the text without the repeats.

A run is a stretch of words in which every word equals the one ``period`` places on, at least three periods
and 24 words long, with the smallest such period, and reaching as far as it can on both sides.

For each possible period a grid of places is looked at, wide enough that few places are and narrow enough that
every run holds one. Where the words there and one period on agree, the run's ends follow from two questions: how
far do the texts from here on agree, and how far back? These longest common extensions come from an index:

1. Of every 16 places five are sampled, chosen so that any two places reach samples within 15 steps of each other.
2. Only the suffixes that start at samples are sorted, 16 words at a time, by doubling.
3. Two places are compared word by word up to the next pair of samples. From there the least common prefix
   between the two in sorted order, found in a table of minima, says how many blocks of 16 agree.

A chunk of texts shares one index, so short texts cost little; a long text is a chunk of its own. Memory is
in proportion to the chunk.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfloom.llm.workers import map_batches

LEAST_WORDS = 24
LEAST_PERIODS = 3
BLOCK = 16
COVER = (0, 1, 2, 5, 8)  # every difference modulo 16 occurs between two of these
_CHUNK = 1 << 18  # words indexed at once, unless one text has more
_PLACES = 1 << 21  # grid places looked at once
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _steps_to_samples() -> np.ndarray:
    """For two places modulo 16: how many steps lead both to samples."""
    shared = [[next(t for t in range(BLOCK) if {(i + t) % BLOCK, (j + t) % BLOCK} <= {*COVER}) for j in range(BLOCK)] for i in range(BLOCK)]
    return np.array(shared)


_TO_SAMPLES = _steps_to_samples()


class Extensions:
    """Tells how many words agree from any two places of the same text on.

    ``words`` are the word numbers of all texts one after the other, each text ended by a number of its own;
    ``texts`` has the number of the text that each place belongs to.
    """

    def __init__(self, words: np.ndarray, texts: np.ndarray):
        size = len(words)
        self.words = np.concatenate([words, -size - 1 - np.arange(4 * BLOCK)])
        blocks = self.words.astype(np.uint64)
        for turn in range(3):  # spreads the numbers over all 64 bits
            blocks = (blocks ^ (blocks >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15 + 2 * turn)
        for width in (1, 2, 4, 8):
            blocks = blocks[:-width] * np.uint64(0xD6E8FEB86659FD93 + 2 * width) + (blocks[width:] ^ (blocks[width:] >> np.uint64(29)))
        samples = np.flatnonzero(np.isin(np.arange(size) % BLOCK, COVER))
        self.sample_at = np.full(size + 2 * BLOCK, len(samples))  # past the end: one more sample, which is least
        self.sample_at[samples] = np.arange(len(samples))
        # Blocks of different texts never count as equal: only places of one text are compared.
        keys = blocks[samples] + texts[samples].astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
        levels = [self._ranked(keys)]
        while levels[-1].max(initial=0) < len(samples):
            ahead = self._ahead(samples, len(levels) - 1)
            levels.append(self._ranked(levels[-1][:-1] * (len(samples) + 1) + levels[-1][ahead]))
        self.order = levels[-1][:-1] - 1
        self._index_prefixes(samples, levels)

    @staticmethod
    def _ranked(keys: np.ndarray) -> np.ndarray:
        """Ranks from 1; the sample past the end has rank 0."""
        return np.append(np.unique(keys, return_inverse=True)[1] + 1, 0)

    def _ahead(self, places: np.ndarray, level: int) -> np.ndarray:
        """The samples ``2 ** level`` blocks after ``places``."""
        return self.sample_at[np.minimum(places + (BLOCK << level), len(self.sample_at) - 1)]

    def _index_prefixes(self, samples: np.ndarray, levels: list[np.ndarray]) -> None:
        """Minima, over stretches of 1, 2, 4 ... neighbours in sorted order, of the number of equal blocks."""
        order = np.argsort(self.order)
        equal = np.zeros(max(len(order) - 1, 0), np.int64)
        tied = np.flatnonzero(levels[0][order[:-1]] == levels[0][order[1:]])
        one, other = samples[order[tied]], samples[order[tied + 1]]
        for level in reversed(range(len(levels) - 1)):
            ranks = levels[level]
            a, b = (self.sample_at[np.minimum(x, len(self.sample_at) - 1)] for x in (one, other))
            same = (ranks[a] == ranks[b]) & (ranks[a] > 0)
            step = same * (1 << level)
            equal[tied] += step
            one, other = one + step * BLOCK, other + step * BLOCK
        self.minima = [equal]
        while len(self.minima[-1]) > 1 << (len(self.minima) - 1):
            last, half = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def _equal_words(self, i: np.ndarray, j: np.ndarray, most: np.ndarray | int) -> np.ndarray:
        """How many words agree from ``i`` and ``j`` on, compared one by one, up to ``most``."""
        found, going = np.zeros(len(i), np.int64), np.arange(len(i))
        most = np.broadcast_to(most, len(i))
        for step in range(BLOCK):
            going = going[(most[going] > step) & (self.words[i[going] + step] == self.words[j[going] + step])]
            if not len(going):
                break
            found[going] += 1
        return found

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words agree from ``i`` and from ``j`` on; ``i < j`` lie in the same text or at its end."""
        steps = _TO_SAMPLES[i % BLOCK, j % BLOCK]
        found = self._equal_words(i, j, steps)
        on = np.flatnonzero(found == steps)
        a, b = self.sample_at[i[on] + steps[on]], self.sample_at[j[on] + steps[on]]
        inside = b < len(self.order)
        on, a, b = on[inside], self.order[a[inside]], self.order[b[inside]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        blocks = np.zeros(len(on), np.int64)
        for k in np.unique(level):
            at = level == k
            table = self.minima[k]
            blocks[at] = np.minimum(table[low[at]], table[high[at] - (1 << k)])
        found[on] += blocks * BLOCK
        on = np.flatnonzero(found >= steps)
        found[on] += self._equal_words(i[on] + found[on], j[on] + found[on], BLOCK)
        return found


def _grid(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The places to look at, a bounded number at a time: text, place in the text, period.

    A run's words agree with those one period on over at least ``step`` places, so one of the grid is among them.
    """
    longest = np.where(sizes >= LEAST_WORDS, sizes // LEAST_PERIODS, 0)
    ends = np.cumsum(longest)
    total = int(ends[-1]) if len(ends) else 0
    for first in range(0, total, _PLACES // 16):
        row = np.arange(first, min(first + _PLACES // 16, total))
        text = np.searchsorted(ends, row, side="right")
        period = row - (ends - longest)[text] + 1
        step = np.maximum(LEAST_WORDS, LEAST_PERIODS * period) - period
        counts = (sizes[text] - period + step - 1) // step
        bounds = np.cumsum(counts)
        cuts = np.searchsorted(bounds, np.arange(_PLACES, bounds[-1] + _PLACES, _PLACES))
        for low, high in zip([0, *(cuts + 1)], [*(cuts + 1), len(row)]):
            part = slice(low, high)
            if (n := counts[part]).sum():
                number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                yield np.repeat(text[part], n), number * np.repeat(step[part], n), np.repeat(period[part], n)


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """For each text, given as non-negative word numbers, its runs as rows ``start, length, period``, in order."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    words = np.concatenate([part for k, t in enumerate(texts) for part in (t, [-k - 1])]) if texts else np.empty(0, np.int64)
    agreeing = []
    for text, place, period in _grid(sizes):
        at = starts[text] + place
        same = np.flatnonzero(words[at] == words[at + period])
        agreeing.append(np.stack([text[same], at[same], period[same]]))
    if not agreeing or not sum(a.shape[1] for a in agreeing):
        return [np.empty((0, 3), np.int64)] * len(texts)
    text, at, period = np.concatenate(agreeing, axis=1)
    belongs = np.repeat(np.arange(len(texts)), sizes + 1)
    onward = Extensions(words, belongs)(at, at + period)
    # Backwards the same index is built over the reversed words; each text's mark then has to come after it.
    turned = np.concatenate([part for k, t in reversed([*enumerate(texts)]) for part in (t[::-1], [-k - 1])])
    mirror = (len(words) - starts - sizes - 1)[text] + sizes[text] - (at - starts[text])
    back = Extensions(turned, belongs.max() - np.repeat(np.arange(len(texts)), (sizes + 1)[::-1]))(mirror - period, mirror)
    start, length = at - starts[text] - back, onward + back + period
    long = np.flatnonzero(length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period))
    rows = np.unique(np.stack([text, start, length, period], axis=1)[long], axis=0)
    # The same stretch also repeats with multiples of its period; the least comes first.
    rows = rows[np.append(True, (rows[1:, :3] != rows[:-1, :3]).any(axis=1))[: len(rows)]]
    rows = rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]
    return np.split(rows[:, 1:], np.searchsorted(rows[:, 0], np.arange(1, len(texts))))


def _chunks(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    chunk, size = [], 0
    for text in texts:
        words = (text or "").encode().split()  # of bytes: splits at ASCII white space only
        if chunk and size + len(words) > _CHUNK:
            yield chunk
            chunk, size = [], 0
        chunk.append(words)
        size += len(words)
    if chunk:
        yield chunk


def _collapse(words: list[bytes], runs: np.ndarray) -> str:
    """``words`` without those that a run repeats."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode()


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, collapsed = [], []
        for chunk in _chunks(batch.column("text").to_pylist()):
            number = defaultdict()
            number.default_factory = number.__len__
            runs = find_runs([np.fromiter(map(number.__getitem__, words), np.int64, len(words)) for words in chunk])
            found += runs
            collapsed += map(_collapse, chunk, runs)
        rows = np.concatenate([np.empty((0, 3), np.int64), *found])
        offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
        structs = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)], fields=[*RUN])
        runs = pa.ListArray.from_arrays(pa.array(offsets), structs)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs, pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, runs, collapsed``: one row per row of ``docs``.

    ``runs`` lists every run's ``start`` (word number from 0), ``length`` and ``period``, by start and period.
    ``collapsed`` has the words that no run repeats, each run's first period included, joined by single spaces.
    Words are divided by ASCII white space. A null or empty text has no runs and collapses to an empty one.
    Repeated rows give repeated rows, an empty table an empty result. Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    run = "struct<start: long, length: long, period: long>"
    return map_batches(rows, _search, f"doc_id {docs.schema[key].dataType.simpleString()}, runs array<{run}>, collapsed string")


def summarise_runs(found: DataFrame) -> DataFrame:
    """One row per document: the number of runs, the one that repeats most often, and digests of all runs and the rest.

    Of runs that repeat equally often the first counts, then the one with the smaller period; without runs its
    columns are null. ``exponent_milli`` is the length in thousandths of the period, rounded down.
    """
    most = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r["length"].alias("length")))
    )
    start, period, length = -most["col2"], -most["col3"], most["length"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

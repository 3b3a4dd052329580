"""Groups the spellings of a word: rare ones lead to a frequent one that differs by a single letter.

Two words are near when one inserted, deleted or replaced letter turns one into the other. Such an edit changes how
often the letters occur by one more of a letter, one fewer, or both. So words are arranged in a trie by these counts,
one group of letters after the other, and a search from the top may once take a branch with one letter more and once
one with a letter fewer. Only words at the leaves it reaches are compared letter by letter.

An edit leaves the first two letters of a word or the last two as they are. So every task holds the trie of the words
that begin with two given letters, or that end with them. Cells too large for a task are divided by coarse counts:
words go to the cell of their own counts, and as search terms also to the cells one surplus and one deficit away.
Each search term gets one row per cell, with the number of near words and the most frequent one, so nothing grows
with the number of pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfloom.llm.workers import map_batches, send_library
from rdfloom.session import freeze

LEAST_LETTERS = 5
LEAST_COUNT = 3
CELL_LIMIT = 50_000  # words in the part of the trie that one task holds
LEVELS = 16
BEGINNINGS, ENDS = "<", ">"  # mark the cells of words that begin or end alike
_BLOCK = 1 << 18  # search states followed at once


def spell_counts(
    docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT
) -> DataFrame:
    """``word, n``: how often each word of the texts occurs, if it is long and frequent enough.

    Words are runs of the letters A to Z, a to z and U+00C0 to U+00FF; only A to Z are lower-cased. Null and empty
    texts have none.
    """
    if least_letters < 4:
        raise ValueError("words to be grouped have at least four letters")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile("[a-zÀ-ÿ]{%d,}" % least_letters).findall
        for batch in batches:
            words = Counter()
            for value in batch.column("text"):
                words.update(find((value.as_py() or "").encode().lower().decode()))  # of bytes: changes A-Z only
            yield pa.RecordBatch.from_pydict({"word": pa.array(words.keys(), pa.string()), "n": pa.array(words.values(), pa.int64())})

    found = map_batches(docs.select(F.col(text).cast("string").alias("text")), counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def letter_counts(words: list[str], groups: int) -> np.ndarray:
    """How many letters of each group every word has; a letter's group is its code point modulo ``groups``."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    return np.bincount(word * groups + letters % groups, minlength=len(words) * groups).reshape(-1, groups)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :])


class CountTrie:
    """The words of one cell by their letter counts, level by level."""

    def __init__(self, words: list[str]):
        counts = letter_counts(words, LEVELS)
        self.base = int(counts.max(initial=0)) + 3
        node, self.levels = np.zeros(len(words), np.int64), []
        for column in counts.T:
            # A child is known by its parent's number and its own count.
            keys, node = np.unique(node * self.base + column + 1, return_inverse=True)
            self.levels.append(keys)
        self.order = np.argsort(node, kind="stable")
        self.starts = np.searchsorted(node[self.order], np.arange(len(self.levels[-1]) + 1))

    def search(self, terms: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of term and word numbers whose letter counts are one edit apart or equal."""
        counts = letter_counts(terms, LEVELS) + 1
        start = np.flatnonzero((counts < self.base).all(axis=1))  # the others have two letters more than any word
        todo = [(0, start, np.zeros_like(start), np.zeros_like(start))]
        while todo:
            level, term, node, spent = todo.pop()
            if level == LEVELS:
                size = self.starts[node + 1] - self.starts[node]
                place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                yield np.repeat(term, size), self.order[np.repeat(self.starts[node], size) + place]
                continue
            if len(term) > _BLOCK:
                half = len(term) // 2
                todo += [(level, term[:half], node[:half], spent[:half]), (level, term[half:], node[half:], spent[half:])]
                continue
            keys, wanted, onward = self.levels[level], node * self.base + counts[term, level], []
            for change, cost in ((0, 0), (1, 1), (-1, 2)):
                may = np.flatnonzero((spent & cost) == 0) if cost else np.arange(len(term))
                key = wanted[may] + change
                child = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                there = keys[child] == key
                onward.append((term[may[there]], child[there], spent[may[there]] | cost))
            todo.append((level + 1, *map(np.concatenate, zip(*onward))))


def _first_letters(words: list[str]) -> np.ndarray:
    """The low bytes of each word's first eight letters, as one number."""
    letters = np.array(words, "U8").view(np.uint32).reshape(-1, 8)
    return letters.astype(np.uint8).view(">u8").ravel().astype(np.uint64)


def _equal_letters(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many of the eight letters agree before the first that doesn't."""
    differ = a ^ b
    highest = np.frexp((differ & ~(differ >> np.uint64(1))).astype(np.float64))[1]  # clears what could round up
    return (64 - highest) // 8


def _search_cell(cell: pa.Table) -> pa.Table:
    """For every search term with near words in this cell: how many, and the most frequent one."""
    terms, counts = cell.column("word").to_pylist(), cell.column("n").to_pylist()
    by_end = cell.column("cell")[0].as_py().startswith(ENDS)
    own = np.flatnonzero(cell.column("own").to_numpy())
    near, best = Counter(), {}
    if len(own):
        heads, tails = _first_letters(terms), _first_letters([t[::-1] for t in terms])
        sizes = np.fromiter(map(len, terms), np.int64, len(terms))
        for some, others in CountTrie([terms[k] for k in own]).search(terms):
            others = own[others]
            # All letters but one agree from one end or the other; of long words, eight letters are looked at here.
            agree = _equal_letters(heads[some], heads[others]) + _equal_letters(tails[some], tails[others])
            likely = agree >= np.minimum(np.maximum(sizes[some], sizes[others]) - 1, 8)
            for i, j in zip(some[likely].tolist(), others[likely].tolist()):
                a, b = terms[i], terms[j]
                # Words that also begin alike have met in the cell of their first letters.
                if one_edit_apart(a, b) and not (by_end and a[:2] == b[:2]):
                    near[i] += 1
                    best[i] = min(best.get(i, (0, "")), (-counts[j], b))
    found = [*near]
    return pa.table(
        {
            "word": pa.array([terms[i] for i in found], pa.string()),
            "n_near": pa.array([near[i] for i in found], pa.int64()),
            "best_n": pa.array([-best[i][0] for i in found], pa.int64()),
            "best": pa.array([best[i][1] for i in found], pa.string()),
        }
    )


def _in_cells(words: DataFrame, divided: dict[str, int], search: bool) -> DataFrame:
    """``cell, coarse, word, n, own``: every word in the cells of its first and of its last two letters.

    The cells in ``divided`` are split by the coarse counts of so many groups of letters. There a word goes to the
    part of its own counts and, to ``search``, to those one surplus and one deficit away.
    """

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            for cells in ([BEGINNINGS + w[:2] for w in words], [ENDS + w[-2:] for w in words]):
                groups = np.array([divided.get(c, 0) for c in cells], np.int64)
                for g in np.unique(groups).tolist():
                    rows = np.flatnonzero(groups == g)
                    counts = letter_counts([words[k] for k in rows], max(g, 1))[:, :g]
                    steps = [np.zeros(g, int), *np.eye(g, dtype=int)] if search else [np.zeros(g, int)]
                    for move in sorted({tuple((more - fewer).tolist()) for more, fewer in product(steps, steps)}):
                        moved = counts + np.array(move, int)
                        there = (moved >= 0).all(axis=1)
                        columns = [[cells[k] for k in rows[there]], [" ".join(map(str, c)) for c in moved[there].tolist()]]
                        own = np.full(there.sum(), not any(move))
                        yield pa.RecordBatch.from_arrays(
                            [*(pa.array(c, pa.string()) for c in columns), *batch.take(pa.array(rows[there])).columns, pa.array(own)],
                            ["cell", "coarse", "word", "n", "own"],
                        )

    return map_batches(words.select("word", "n"), placed, "cell string, coarse string, word string, n long, own boolean")


def _divide_cells(words: DataFrame, cell_limit: int) -> dict[str, int]:
    """The cells with too many words for a task, and how many groups of letters to divide each by.

    There are at most as many cells as pairs of letters, whatever the number of words.
    """
    divided, full = {}, True
    while full:
        sizes = _in_cells(words, divided, search=False).groupBy("cell", "coarse").count()
        full = [r["cell"] for r in sizes.where(F.col("count") > cell_limit).select("cell").distinct().collect()]
        full = [cell for cell in full if divided.get(cell, 0) < LEVELS]
        divided |= {cell: max(2, 2 * divided.get(cell, 0)) for cell in full}
    return divided


def near_words(words: DataFrame, cell_limit: int = CELL_LIMIT) -> DataFrame:
    """``word, n_near, best, best_n`` for every word that has near words.

    ``words`` has distinct words of four letters or more and their ``n``. ``best`` is the near word with the largest
    ``n``, the first in code-point order if several have it.
    """
    send_library(words.sparkSession)
    found = _in_cells(words, _divide_cells(words, cell_limit), search=True).groupBy("cell", "coarse").applyInArrow(_search_cell, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("order"), "best"))
    return (
        found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("first"))
        .select("word", "n_near", F.col("first.best").alias("best"), (-F.col("first.order")).alias("best_n"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the steps ``word`` to ``form`` end. Each round doubles the steps taken."""
    roots, moving = freeze(forms.select("word", F.col("form").alias("root")), "spelling-roots"), True
    while moving:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = freeze(
            roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
            "spelling-roots",
        )
        moving = not roots.where("moved").isEmpty()
        roots = roots.select("word", "root")
    return roots


def group_spellings(counts: DataFrame, cell_limit: int = CELL_LIMIT) -> DataFrame:
    """``word, form, root, n, n_near, form_n``: one row per row of ``counts``, which has distinct words and their ``n``.

    A word's ``form`` is its most frequent near word, if that occurs at least twice as often; otherwise it is null, and so
    is ``form_n``, its count. ``root`` is the last word reached from form to form, or the word itself. ``n_near``
    counts all near words. An empty table gives an empty result.
    """
    words = freeze(counts.select("word", "n"), "spelling-words")
    found = words.join(near_words(words, cell_limit), "word", "left")
    leads = F.col("best_n") >= 2 * F.col("n")
    formed = freeze(
        found.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(leads, F.col("best")).alias("form"), F.when(leads, F.col("best_n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

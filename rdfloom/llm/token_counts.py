"""Token counts of a byte-level byte-pair vocabulary, without producing tokens.

Every merge joins two neighbouring symbols into one, so a word has as many tokens as
it has bytes, less the merges it allows. The merges of a word are found on a linked
list of its symbols with a heap of candidate pairs: the pair of the lowest rank, the
leftmost first, is merged, and the two pairs beside it become candidates. That takes
O(n log n) steps even for one unbroken string of megabytes. Words repeat, so each task
remembers the counts of a bounded number of short words.

The vocabulary is a JSON file of the ``tokenizers`` library with the byte-level
splitter; a file with a normaliser or another splitter is refused. Added tokens
found in a text count as one token each, as they do there by default.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.llm.workers import map_batches

TOKENIZER = "byte_bpe_50k.json"
LIMIT = 1024
# How the byte-level splitter cuts a text into words; merges never cross a cut.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_REMEMBERED = 400_000
_LONGEST_REMEMBERED = 64


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file, and its byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenCounter(dict):
    """Counts tokens; as a dict it maps words to their counts and fills itself."""

    def __init__(self, spec: str):
        super().__init__()
        loaded = json.loads(spec)
        model, splitter = loaded["model"], loaded["pre_tokenizer"]
        if (
            model["type"] != "BPE"
            or loaded["normalizer"]
            or splitter["type"] != "ByteLevel"
            or splitter["add_prefix_space"]
            or not splitter["use_regex"]
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in loaded["added_tokens"])
        ):
            raise ValueError("only plain byte-level byte-pair vocabularies are supported")
        letters = _byte_letters()
        number = {bytes([b]): b for b in range(256)}
        # A pair of symbol numbers, as one integer, gives the rank of its merge; a rank gives the merged symbol.
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, merge in enumerate(model["merges"]):
            left, right = (bytes(letters[c] for c in part) for part in (merge if isinstance(merge, list) else merge.split(" ")))
            self.ranks[number[left] << 32 | number[right]] = rank
            self.merged.append(number.setdefault(left + right, len(number)))
        self.find_words = regex.compile(WORDS).findall
        added = [regex.escape(t["content"]) for t in loaded["added_tokens"]]
        self.added = regex.compile("|".join(sorted(added, key=len, reverse=True))) if added else None

    def __missing__(self, word: str) -> int:
        count = self.count_word(word.encode())
        if len(word) <= _LONGEST_REMEMBERED:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[word] = count
        return count

    def count_word(self, word: bytes) -> int:
        """The number of bytes of ``word`` less the merges it allows."""
        ranks, merged = self.ranks.get, self.merged
        symbols = list(word)
        size = count = len(symbols)
        # A candidate is its rank and, below that, the place of its left symbol, as one integer.
        found = map(ranks, [a << 32 | b for a, b in zip(symbols, symbols[1:])])
        heap = [rank << 32 | at for at, rank in enumerate(found) if rank is not None]
        heapify(heap)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        symbols.append(-1)  # stands behind the last symbol and pairs with none
        while heap:
            candidate = heappop(heap)
            rank, at = candidate >> 32, candidate & 0xFFFFFFFF
            right = after[at]
            # It is stale when one of its two symbols has been merged since.
            if symbols[at] < 0 or ranks(symbols[at] << 32 | symbols[right]) != rank:
                continue
            joined = symbols[at] = merged[rank]
            symbols[right] = -1
            count -= 1
            follower = after[at] = after[right]
            if follower < size:
                before[follower] = at
                if (rank := ranks(joined << 32 | symbols[follower])) is not None:
                    heappush(heap, rank << 32 | at)
            left = before[at]
            if left >= 0 and (rank := ranks(symbols[left] << 32 | joined)) is not None:
                heappush(heap, rank << 32 | left)
        return count

    def count(self, text: str | None) -> int:
        """The number of tokens of a whole text; none for a null or empty one."""
        if not text:
            return 0
        parts = self.added.split(text) if self.added else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.find_words(part))) for part in parts)


@cache
def _counter(name: str) -> TokenCounter:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return TokenCounter(file.read())


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens``: size of every text in UTF-8 bytes and in tokens.

    ``tokenizer`` is the path of the vocabulary file, which is sent to the executors once.
    A null text counts as empty. Repeated rows are counted each; an empty table gives an empty
    result. Other columns of ``docs`` are ignored.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(name).count
        for batch in batches:
            tokens = [count(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"), "n_tokens": pa.array(tokens, pa.int64())}
            )

    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(key).alias("doc_id"), F.octet_length(body).cast("long").alias("n_bytes"), body.alias("text"))
    return map_batches(rows, counted, f"doc_id {docs.schema[key].dataType.simpleString()}, n_bytes long, n_tokens long")


def count_document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it is longer than a context of 1,024 tokens.

    The vocabulary lies in ``tokenizer_dir``, by default the folder named by TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    counts = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)

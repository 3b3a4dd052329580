"""SentencePiece encoding with merge dropout, and decoding.

A text is encoded with a byte-pair SentencePiece model. Merges are taken from an agenda,
best score first and leftmost first, but each candidate is skipped with a given chance,
drawn with a seed. Models trained on such text see words in varied
segmentations; another seed, one per epoch say, gives others. With a chance of zero the
result is the model's own segmentation. Decoding always gives the text back exactly.

A candidate's draw is a hash of the seed, the text, its place there and the piece it would make. So a retried
task repeats its output, equal texts are cut alike, and a word is cut anew wherever it stands.

No piece reaches over the start of a word, so each word has an agenda of its own. The words of many texts are
worked on side by side: those of one length are the rows of a table, and every step takes the next candidate of each.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rdfloom.llm.workers import map_batches

MODEL = "piece_bpe_32k.model"
DROPOUT = 0.1
SEED = 1
SPACE = "▁"  # stands for a space in the model's pieces
_LONGEST_ROW = 64  # letters; longer words are worked on one by one
_TEXT_BLOCK = 1 << 21  # letters worked on at once, unless one text has more
_CELLS = 1 << 17  # of a table of words
_NONE = np.int32(2**31 - 1)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_EDGE, _LITERAL = 0x110000, 0x110001  # after all code points: beside a word, and the sign for a space itself


class PairTable:
    """Maps pairs of symbols to the rank of the piece that they make, for whole arrays."""

    def __init__(self, pairs: dict[int, int]):
        self.shift = np.uint64(64 - max(4, (4 * len(pairs)).bit_length()))
        self.keys = np.full((1 << (64 - int(self.shift))) + len(pairs), -1)
        self.ranks = np.full(len(self.keys), _NONE)
        for key, rank in pairs.items():
            slot = int(self._slots(np.array([key]))[0])
            while self.keys[slot] >= 0:
                slot += 1
            self.keys[slot], self.ranks[slot] = key, rank

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).view(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 21) | right
        slots = self._slots(keys)
        held = self.keys[slots]
        ranks = np.where(held == keys, self.ranks[slots], _NONE)
        further = np.flatnonzero((held != keys) & (held >= 0))
        while len(further):
            slots[further] += 1
            held = self.keys[slots[further]]
            same = held == keys[further]
            ranks[further[same]] = self.ranks[slots[further[same]]]
            further = further[~same & (held >= 0)]
        return ranks


class PieceModel:
    """The pieces of a byte-pair model that keeps texts as they are and falls back to bytes."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        names = [model.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        pieces = {names[i]: i for i in plain}
        self.bytes = {int(names[i][3:5], 16): i for i in ids if model.is_byte(i)}
        if len(self.bytes) < 256 or model.decode(model.encode(" Aª  \n")) != " Aª  \n":
            raise ValueError("only models with byte fallback and no normalisation can give texts back exactly")
        if any(SPACE in name.lstrip(SPACE) or "\n" in name for name in pieces):
            raise ValueError("pieces that reach over a space or line end are not supported")
        self.texts = [b""] * len(names)
        for piece, i in pieces.items():
            self.texts[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.texts[i] = bytes([byte])

        # Symbols are numbers: a merged piece's place by falling score, which is also the rank of the merge that
        # makes it, or a letter's code point after all of these.
        ranked = sorted((names[i] for i in plain if len(names[i]) > 1), key=lambda p: (-model.get_score(pieces[p]), pieces[p]))
        self.letters = len(ranked)
        symbols = {piece: rank for rank, piece in enumerate(ranked)}
        self.ids = np.full(self.letters + _LITERAL + 1, -1, np.int32)
        self.ids[: self.letters] = [pieces[piece] for piece in ranked]
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.ids[self.letters + ord(piece)] = i

        def symbol(part: str) -> int | None:
            return self.letters + ord(part) if len(part) == 1 else symbols.get(part)

        self.pairs = {}
        for rank, piece in enumerate(ranked):
            for k in range(1, len(piece)):
                left, right = symbol(piece[:k]), symbol(piece[k:])
                if left is not None and right is not None:
                    self.pairs[left << 21 | right] = rank
        self.ranks = PairTable(self.pairs)

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded as ``ids``."""
        return b"".join(map(self.texts.__getitem__, ids)).decode()[1:]


def _mix(values: np.ndarray) -> np.ndarray:
    """Scatters unsigned 64-bit numbers evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class PieceEncoder:
    """Encodes texts with merge dropout."""

    def __init__(self, model: PieceModel, dropout: float = DROPOUT, seed: int = SEED):
        self.model, self.dropout, self.seed = model, dropout, seed

    def skips(self, places: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Whether the candidates that make the pieces ``ranks`` at ``places`` are skipped."""
        if self.dropout <= 0:
            return np.zeros(len(places), bool)
        draws = _mix(places + ranks.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)
        return draws < np.uint64(min(self.dropout, 1.0) * 2**53)

    def merge_rows(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The symbols left of each row of ``words`` when its agenda is empty; -1 where one was merged into its left."""
        count, width = words.shape[0], words.shape[1] + 2
        ranks_of = self.model.ranks
        table = np.full((count, width), self.model.letters + _EDGE)
        table[:, 1:-1] = words
        ranks = np.full((count, width), _NONE)
        ranks[:, :-1] = ranks_of(table[:, :-1].ravel(), table[:, 1:].ravel()).reshape(count, -1)
        after = np.tile(np.arange(1, width + 1), (count, 1)) + np.arange(count)[:, None] * width
        before = after - 2
        symbols, flat, after, before = table.ravel(), ranks.ravel(), after.ravel(), before.ravel()
        row = np.arange(count)
        while len(row):
            at = (ranks if len(row) == count else ranks[row]).argmin(axis=1)
            cell = row * width + at
            rank = flat[cell]
            going = rank < _NONE
            row, at, cell, rank = row[going], at[going], cell[going], rank[going]
            flat[cell] = _NONE
            merged = ~self.skips(places[row, at - 1], rank)
            cell, rank = cell[merged], rank[merged].astype(np.int64)
            right, left = after[cell], before[cell]
            following = after[right]
            symbols[cell], symbols[right], flat[right] = rank, -1, _NONE
            after[cell], before[following] = following, cell
            flat[cell] = ranks_of(rank, symbols[following])
            flat[left] = ranks_of(symbols[left], rank)
        return table[:, 1:-1]

    def merge_word(self, word: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The same for a single word, in time that hardly grows faster than its length."""
        ranks, symbols, size = self.model.pairs.get, word.tolist(), len(word)
        agenda = [rank << 32 | at for at in range(size - 1) if (rank := ranks(symbols[at] << 21 | symbols[at + 1])) is not None]
        heapify(agenda)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        while agenda:
            candidate = heappop(agenda)
            rank, at = candidate >> 32, candidate & 0xFFFFFFFF
            right = after[at]
            # It is stale when one of its two symbols has been merged since.
            if symbols[at] < 0 or right >= size or ranks(symbols[at] << 21 | symbols[right]) != rank:
                continue
            if self.skips(places[at : at + 1], np.array([rank]))[0]:
                continue
            symbols[at], symbols[right] = rank, -1
            follower = after[at] = after[right]
            if follower < size:
                before[follower] = at
                if (found := ranks(rank << 21 | symbols[follower])) is not None:
                    heappush(agenda, found << 32 | at)
            left = before[at]
            if left >= 0 and (found := ranks(symbols[left] << 21 | rank)) is not None:
                heappush(agenda, found << 32 | left)
        return np.array(symbols)

    def _encode_block(self, texts: list[str]) -> list[np.ndarray]:
        sizes = np.fromiter((len(t) + 1 if t else 0 for t in texts), np.int64, len(texts))
        # The model puts a space before each text.
        letters = np.frombuffer("".join(f" {t}" for t in texts if t).encode("utf-32-le"), np.uint32)
        ends, filled = np.cumsum(sizes), sizes > 0
        space, literal = letters == ord(" "), letters == ord(SPACE)
        alone = (letters == ord("\n")) | literal
        symbols = letters.astype(np.int64) + self.model.letters
        symbols[literal] = self.model.letters + _LITERAL  # goes as bytes, to differ from a space
        symbols[space] = self.model.letters + ord(SPACE)
        first = alone | space
        first[1:] &= ~space[:-1] | alone[1:]
        first[1:] |= alone[:-1]
        first[(ends - sizes)[filled]] = True
        starts = np.flatnonzero(first)
        lengths = np.diff(starts, append=len(letters))
        keys = np.array([xxhash.xxh3_64_intdigest(f"{self.seed} {t}") for t in texts], np.uint64)
        # A place's number is its text's key plus so many steps of an odd number.
        keys -= (ends - sizes).astype(np.uint64) * _STEP
        places = np.repeat(keys, sizes) + np.arange(len(letters), dtype=np.uint64) * _STEP
        for length in np.unique(lengths[lengths > 1]).tolist():
            rows = starts[lengths == length]
            if length > _LONGEST_ROW:
                for at in rows.tolist():
                    symbols[at : at + length] = self.merge_word(symbols[at : at + length], places[at : at + length])
                continue
            for k in range(0, len(rows), _CELLS // length):
                cells = rows[k : k + _CELLS // length, None] + np.arange(length)
                symbols[cells] = self.merge_rows(symbols[cells], places[cells])
        return self._to_ids(symbols, letters, ends)

    def _to_ids(self, symbols: np.ndarray, letters: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        """The piece ids of each text; letters that the model has no piece for become bytes."""
        left = np.flatnonzero(symbols >= 0)
        ids, counts = self.model.ids[symbols[left]], np.searchsorted(left, ends)
        unknown = np.flatnonzero(ids < 0)
        if len(unknown):
            spelt = [[self.model.bytes[b] for b in chr(c).encode()] for c in letters[left[unknown]].tolist()]
            size = np.ones(len(ids), np.int64)
            size[unknown] = [*map(len, spelt)]
            offsets = np.append(0, np.cumsum(size))
            ids = np.repeat(ids, size)
            ids[ids < 0] = np.concatenate(spelt)
            counts = offsets[counts]
        return np.split(ids, counts[:-1])

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """The piece ids of each text; none for a null or empty one."""
        found, block, size = [], [], 0
        for text in texts:
            if block and size + len(text or "") > _TEXT_BLOCK:
                found += self._encode_block(block)
                block, size = [], 0
            block.append(text or "")
            size += len(text or "")
        return found + self._encode_block(block) if block else found

    def encode(self, text: str | None) -> np.ndarray:
        """The piece ids of one text."""
        return self.encode_all([text])[0]


@cache
def _model(name: str) -> PieceModel:
    return PieceModel(SparkFiles.get(name))


@cache
def _encoder(name: str, dropout: float, seed: int) -> PieceEncoder:
    return PieceEncoder(_model(name), dropout, seed)


def encode_pieces(
    docs: DataFrame, model: str, dropout: float = DROPOUT, seed: int = SEED, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, pieces``: the piece ids of every whole text, as an array of integers.

    ``model`` is the path of the model file, which is sent to the executors once. A null or empty text
    has no pieces. Repeated rows are encoded alike; an empty table gives an empty result. Other columns
    of ``docs`` are ignored.
    """
    docs.sparkSession.sparkContext.addFile(model)
    name = os.path.basename(model)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = _encoder(name, dropout, seed).encode_all
        for batch in batches:
            ids = encode_all(batch.column("text").to_pylist())
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            pieces = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pieces], ["doc_id", "pieces"])

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return map_batches(rows, encoded, f"doc_id {docs.schema[key].dataType.simpleString()}, pieces array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with ``text``, the texts that ``encode_pieces`` encoded; a null text comes back empty."""
    encoded.sparkSession.sparkContext.addFile(model)
    name = os.path.basename(model)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_model(name).decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in batch.column("pieces")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return map_batches(encoded, decoded, StructType([*encoded.schema.fields, StructField("text", StringType())]))


def encode_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as piece ids with a tenth of all merges skipped, and the number of ids.

    ``text_sha256`` is the digest of the text that the ids decode to, to compare with the document's own.
    The model lies in ``tokenizer_dir``, by default the folder named by TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    pieces = encode_pieces(spark.read.parquet(f"{folder}/documents.parquet"), path)
    decoded = decode_pieces(pieces.withColumn("n_pieces", F.size("pieces").cast("long")), path)
    return decoded.withColumn("text_sha256", F.sha2("text", 256)).drop("text")

"""Near duplicates by MinHash with tensored banding, every link confirmed on the full sets.

A document's set holds its distinct shingles of five words. Two documents are linked when their sets share at
least 85% of their union.

Tables of a MinHash index are usually filled with keys of their own, each made of several minhashes. Here two
small collections of keys are made instead, and every pair of one key from each makes a table. So 18 + 18 keys
of five minhashes fill 324 tables: 180 minhashes do the work of 3,240. Documents linked at exactly 85% share
no table with a chance of 1 in 19,000, and closer ones with far less.

Documents are grouped by the keys of the first collection only; within a group those of the second tell the
tables apart. Each document is then tied to one other of its table, not to all, and what hangs together is a
cluster of candidates. A cluster's sets are compared in full, so no link inside is missed and no other reported.

Equal sets are merged first. A group with too many members for one task is divided into its tables by Spark, and
a large cluster is compared block by block, so that no task has to hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.llm.components import connected_components
from rdfloom.llm.workers import map_batches, send_library
from rdfloom.session import freeze

SHINGLE_WORDS = 5
PERCENT = 85
KEYS = 18  # in each of the two collections
MINHASHES = 5  # in each key
GROUP_LIMIT = 20_000  # documents of one group that a task divides into tables itself
BLOCK_SHINGLES = 1_000_000  # shingles of one block of a cluster

_ODD = np.random.default_rng(5).integers(0, 1 << 63, 2 * KEYS * MINHASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = np.random.default_rng(6).integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    """Remembers the hashes of a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1 << 20:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: dict, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes; fewer words than a shingle's make one of all."""
    words = (text or "").encode().lower().split()  # of bytes: changes A-Z only, splits at ASCII white space only
    if not words:
        return np.empty(0, np.uint64)
    one = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    wide = min(shingle_words, len(words))
    out = np.full(len(words) - wide + 1, wide, np.uint64)
    for k in range(wide):
        out += one[k : len(one) - wide + 1 + k] * _PLACE[k]
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(out ^ (out >> np.uint64(32)))


def table_keys(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of both collections for a set that is not empty: 64-bit and 32-bit numbers."""
    least = np.full(len(_ODD), np.iinfo(np.uint64).max)
    for k in range(0, len(shingles), 4096):
        np.minimum(least, np.multiply.outer(_ODD, shingles[k : k + 4096]).min(axis=1), out=least)
    keys = ((least ^ (least >> np.uint64(29))).reshape(-1, MINHASHES) * _PLACE[:MINHASHES]).sum(axis=1, dtype=np.uint64)
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return keys[:KEYS].view(np.int64), (keys[KEYS:] >> np.uint64(32)).astype(np.uint32)


def _signer(shingle_words: int):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            sizes, sets, first, second = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), hashes, shingle_words)
                keys = table_keys(shingles) if len(shingles) else (np.empty(0, np.int64), np.empty(0, np.uint32))
                sizes.append(len(shingles))
                sets.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                first.append(keys[0])
                second.append(keys[1].tobytes())
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, first)], dtype=np.int32)), pa.array(np.concatenate([np.empty(0, np.int64), *first])))
            columns = [*batch.columns, pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), lists, pa.array(second, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_shingles", "set", "first", "second"])

    return signed


def _tie_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties every member of a group to the first one that shares a table with it."""
    for batch in batches:
        members = batch.column("members")
        sizes = members.value_lengths().to_numpy()
        nodes = members.flatten().field("node").to_numpy()
        second = np.frombuffer(b"".join(members.flatten().field("second").to_pylist()), np.uint32).reshape(-1, KEYS)
        group = np.repeat(np.arange(len(sizes), dtype=np.uint64) << np.uint64(32), sizes)
        ties = [np.empty((0, 2), np.int64)]
        for key in second.T:
            _, first, table = np.unique(group | key, return_index=True, return_inverse=True)
            tied = np.stack([nodes, nodes[first[table]]], axis=1)
            ties.append(tied[tied[:, 0] != tied[:, 1]])
        ties = np.unique(np.concatenate(ties), axis=0)
        yield pa.RecordBatch.from_pydict({"node": pa.array(ties[:, 0]), "near": pa.array(ties[:, 1])})


def _candidates(signed: DataFrame, group_limit: int) -> DataFrame:
    """``node, near``: ties that join all documents which share a table."""
    keyed = signed.select("node", "second", F.posexplode("first").alias("at", "key"))
    sizes = keyed.groupBy("at", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = freeze(sizes, "minhash-groups")
    fitting = (
        keyed.join(shared.where(F.col("n") <= group_limit).select("at", "key").hint("merge"), ["at", "key"])
        .groupBy("at", "key")
        .agg(F.collect_list(F.struct("node", "second")).alias("members"))
    )
    ties = map_batches(fitting.select("members"), _tie_groups, "node long, near long")
    full = shared.where(F.col("n") > group_limit).select("at", "key")
    if full.isEmpty():
        return ties
    tables = keyed.join(full, ["at", "key"]).select(
        "node", "at", "key", F.explode(F.sequence(F.lit(0), F.lit(KEYS - 1))).alias("other"),
        F.substring("second", F.lit(4) * F.col("other") + 1, F.lit(4)).alias("table"),
    )
    of_table = ["at", "key", "other", "table"]
    first = tables.groupBy(*of_table).agg(F.min("node").alias("near"))
    return ties.unionByName(tables.join(first, of_table).where("node != near").select("node", "near").distinct())


def _comparer(shingle_words: int, percent: int):
    def compared(block: pa.Table) -> pa.Table:
        """Links that join the documents of one block whose sets are alike."""
        hashes, nodes = _WordHashes(), block.column("node").to_numpy()
        sets = [shingle_set(text.as_py(), hashes, shingle_words) for text in block.column("text")]
        sizes = np.array([len(s) for s in sets])
        names, codes = np.unique(np.concatenate(sets), return_inverse=True)
        sets = np.split(codes, np.cumsum(sizes)[:-1])
        rest, lengths, marked = np.arange(1, len(nodes)), sizes[1:], np.zeros(len(names), bool)
        codes, root, reach, links = codes[sizes[0] :], 0, [0], []
        while len(rest):
            if not reach:
                root, rest, codes, lengths = rest[0], rest[1:], codes[lengths[0] :], lengths[1:]
                reach = [root]
                continue
            at = reach.pop()
            marked[sets[at]] = True
            both = np.add.reduceat(marked[codes], np.cumsum(lengths) - lengths, dtype=np.int64)
            marked[sets[at]] = False
            near = 100 * both >= percent * (lengths + sizes[at] - both)
            if near.any():
                reach.extend(rest[near])
                links += [(nodes[k], nodes[root]) for k in rest[near]]
                codes = codes[np.repeat(~near, lengths)]
                rest, lengths = rest[~near], lengths[~near]
        found = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"node": found[:, 0], "near": found[:, 1]})

    return compared


def _confirmed(rows: DataFrame, clusters: DataFrame, shingle_words: int, percent: int, block_shingles: int) -> DataFrame:
    """``node, near``: links between documents of the same cluster, enough to join all that are alike."""
    members = rows.select("node", "text").join(clusters, "node")
    blocks = (
        rows.select("node", "n_shingles").join(clusters, "node").groupBy("root")
        .agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = members.join(blocks, "root").select("root", "node", "text", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    low, high = F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    send_library(rows.sparkSession)
    return pairs.select("root", low, high, "node", "text").groupBy("root", "low", "high").applyInArrow(
        _comparer(shingle_words, percent), "node long, near long"
    )


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    group_limit: int = GROUP_LIMIT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """``doc_id, n_shingles, component_id``: one row per row of ``docs``.

    ``component_id`` is the smallest ``key`` reachable over links, the document itself included. Texts without
    words, null ones too, have an empty set and no links. A null ``key`` is passed over in the smallest unless it
    stands alone. Repeated rows have equal sets and are linked. An empty table gives an empty result. Other columns
    of ``docs`` are ignored.
    """
    id_type = docs.schema[key].dataType.simpleString()
    signed = map_batches(
        docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text")),
        _signer(shingle_words),
        f"doc_id {id_type}, text string, n_shingles long, set binary, first array<long>, second binary",
    )
    rows = freeze(signed.withColumn("node", F.monotonically_increasing_id()), "minhash")
    sets = freeze(
        rows.where("set IS NOT NULL").groupBy("set").agg(F.min("node").alias("node"), F.min("doc_id").alias("first_id")), "minhash-sets"
    )
    # Both sides of these joins grow with the input, so they are merged at every size.
    distinct = freeze(rows.select("node", "first", "second").join(sets.select("node").hint("merge"), "node", "left_semi"), "minhash-keys")
    tied = connected_components(_candidates(distinct, group_limit))
    clusters = freeze(tied.unionByName(tied.select(F.col("root").alias("node"), "root").distinct()), "minhash-clusters")
    roots = connected_components(_confirmed(rows, clusters, shingle_words, percent, block_shingles))
    rooted = sets.join(roots, "node", "left").select("set", "first_id", F.coalesce("root", "node").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.select("set", "root").join(smallest, "root").select("set", "component_id")
    return rows.select("doc_id", "n_shingles", "set").join(components, "set", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its component of near duplicates and whether it is the one to keep."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))

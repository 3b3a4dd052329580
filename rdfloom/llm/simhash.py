"""Near duplicates by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits; a bit is set where more than half of the text's shingle
hashes have it set. Two texts are linked when their fingerprints differ in at most
``radius`` bits.

Links are found with masks instead of random tables. Every bit position gets a
non-zero code of ``radius + 1`` bits, and every non-zero selector of ``radius + 1`` bits
gives one mask: the positions whose code has odd parity under it. At most ``radius``
codes leave some selector orthogonal to all of them, so any two fingerprints within
the radius agree on all bits of at least one mask: no pair can be missed.

Equal fingerprints are merged first, so copies cost nothing further. Within a bucket
only one link per fingerprint is kept, not one per pair. A bucket with more than
``bucket_limit`` different fingerprints is divided again by masks over the bits it has
left, which keeps the guarantee, until at most eight bits and so 256 fingerprints are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.llm.components import connected_components
from rdfloom.llm.workers import map_batches
from rdfloom.session import freeze

SHINGLE_WORDS = 4
RADIUS = 4
BUCKET_LIMIT = 20_000
_BLOCK = 1 << 17  # shingles whose bits are counted at once


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit number; zero for a text without words."""
    words = (text or "").encode().lower().split()  # of bytes: changes A-Z only, splits at ASCII white space only
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words, 0)
    starts, ends = starts[: last + 1], ends[min(shingle_words, len(words)) - 1 :]
    ones = np.zeros(64, np.int64)
    for k in range(0, len(starts), _BLOCK):
        spans = zip(starts[k : k + _BLOCK].tolist(), ends[k : k + _BLOCK].tolist())
        hashes = b"".join([xxhash.xxh64_digest(joined[s:e], 42) for s, e in spans])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint``: the SimHash of every text, as a long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(prints, pa.int64())})

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return map_batches(rows, hashed, f"doc_id {docs.schema[key].dataType.simpleString()}, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def covering_masks(radius: int, agreed: int = 0) -> list[int]:
    """Masks over the 64 bits, each holding the ``agreed`` bits and about half of the others.

    For any ``radius`` positions outside ``agreed`` at least one mask leaves all of them out.
    """
    free = [i for i in range(64) if not agreed >> i & 1]
    selectors = range(1, 1 << (radius + 1))
    codes = {i: 1 + k % len(selectors) for k, i in enumerate(free)}
    return [agreed | sum(1 << i for i in free if (codes[i] & s).bit_count() % 2) for s in selectors]


def _bucket_links(radius: int):
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, roots = [], []
            for members in batch.column("members"):
                rest = np.sort(members.values.to_numpy())
                while len(rest) > 1:
                    root, rest = rest[0], rest[1:]
                    reach = [root]
                    while reach and len(rest):
                        near = np.bitwise_count((rest ^ reach.pop()).view(np.uint64)) <= radius
                        found, rest = rest[near], rest[~near]
                        reach.extend(found)
                        nodes.extend(found)
                        roots.extend([root] * len(found))
            yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.int64()), "near": pa.array(roots, pa.int64())})

    return linked


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """``node, near``: links that join any two of the distinct longs ``fingerprint`` within ``radius`` bits.

    Not every such pair is listed, but all of them end up connected, and nothing else does.
    """
    masks = covering_masks(radius)
    todo = prints.select("fingerprint", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    links = None
    while True:
        todo = todo.withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = todo.groupBy("mask", "shared").agg(F.count(F.lit(1)).alias("n"))
        too_full = (F.col("n") > bucket_limit) & (F.bit_count("mask") < 56)
        full = freeze(sizes.where(too_full).select("mask", "shared"), "full-buckets")
        split = [r["mask"] for r in full.select("mask").distinct().collect()]  # a few masks, not their buckets
        fitting = todo.join(full, ["mask", "shared"], "left_anti") if split else todo
        buckets = fitting.groupBy("mask", "shared").agg(F.collect_list("fingerprint").alias("members"))
        found = map_batches(
            buckets.where(F.size("members") > 1).select("members"), _bucket_links(radius), "node long, near long"
        )
        links = found if links is None else links.unionByName(found)
        if not split:
            return links
        finer = prints.sparkSession.createDataFrame(
            [(m, _signed(f)) for m in split for f in covering_masks(radius, m % (1 << 64))], "mask long, finer long"
        )
        todo = freeze(
            todo.join(full, ["mask", "shared"], "left_semi")
            .join(F.broadcast(finer), "mask")
            .select("fingerprint", F.col("finer").alias("mask"))
            .distinct(),
            "split-buckets",
        )


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """``doc_id, fingerprint, component_id``: one row per row of ``docs``.

    ``component_id`` is the smallest ``key`` reachable over links of at most ``radius`` differing
    bits, the document itself included. Texts without words, null ones too, have fingerprint zero and
    are linked like any other. A null ``key`` is passed over in the smallest unless it stands alone.
    An empty table gives an empty result. Other columns of ``docs`` are ignored.
    """
    rows = freeze(fingerprints(docs, key, text, shingle_words), "simhash")
    prints = freeze(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    roots = connected_components(fingerprint_links(prints, radius, bucket_limit))
    rooted = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    components = rooted.select("fingerprint", "root").join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its component of near duplicates."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))

"""Document fingerprints by consistent weighted sampling.

A text is its words with their numbers of occurrences as weights. For each position of the
fingerprint every word draws, from hashes of the word alone, gamma-distributed ``r`` and ``c`` and
a uniform ``b``. With ``t = floor(ln(weight) / r + b)`` the word whose
``ln(c) - r * (t - b + 1)`` is smallest is the sample. Two texts have the same
sample at a position with a probability equal to their generalised Jaccard similarity, the sum
of the smaller weights over the sum of the larger ones; so the share of equal positions
estimates it. The smallest value itself identifies word and ``t``, so it is all that is kept.

Positions share some of their ``r`` and ``c`` draws, never all three values. That leaves the
probability at each position as it is and saves most of the logarithms.

Everything is built-in column expressions. Words are counted within their row, so no task
holds more than the rows it is at and one row of minima per document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.operators.ids import number_rows
from rdfloom.session import freeze

POSITIONS = 64
_R_DRAWS = 8
_C_DRAWS = 16
_DIGITS = 4  # hexadecimal digits of a position in the printed fingerprint
_WHITE = " \t\n\x0b\x0c\r"


def _log_uniforms(draw: str) -> str:
    """The logarithm of the product of two uniform numbers made from the hash ``draw``."""
    low, high = f"(({draw} & 4294967295) + 0.5D)", f"(shiftrightunsigned({draw}, 32) + 0.5D)"
    return f"ln({low} * {high} * {2.0**-64!r}D)"


def _smallest(position: int) -> str:
    """The smallest sampling value over all words at one position."""
    draw = position % _R_DRAWS
    c = f"c{position // (POSITIONS // _C_DRAWS)}"
    # An odd multiplier below 2^31 turns 31 random bits into others.
    b = f"(((bits * {(2654435769 * (2 * position + 1)) % (1 << 31) | 1}) & 2147483647) * {2.0**-31!r}D)"
    return f"min({c} - r{draw} * (floor(w{draw} + {b}) - {b} + 1)) AS s{position}"


def weighted_fingerprints(texts: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint``, one row per row of ``texts``.

    A fingerprint is 64 groups of four hexadecimal digits, one per position. Equal texts have equal
    fingerprints, whatever their white space; texts without words, null ones too, are equal to each
    other. Repeated rows get one fingerprint each, and an empty table gives an empty result.
    """
    rows = texts.select(*keys, F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("body"))
    keys = [*keys, "row"]
    words = F.transform(F.split(F.btrim("body", F.lit(_WHITE)), r"[\x20\x09-\x0D]+"), lambda word: F.xxhash64(word))
    weighed = (
        rows.select(*keys, F.sort_array(words).alias("words"))
        .select(*keys, "words", F.expr("filter(sequence(0, size(words) - 1), i -> i = 0 OR words[i] != words[i - 1])").alias("starts"))
        .selectExpr(
            *keys,
            "inline(transform(starts, (s, i) -> struct(words[s] AS word, ln(coalesce(get(starts, i + 1), size(words)) - s) AS weight)))",
        )
    )
    hashed = weighed.selectExpr(
        *keys,
        "weight",
        "xxhash64(word, 0) & 2147483647 AS bits",
        *[f"xxhash64(word, {1 + i}) AS hr{i}" for i in range(_R_DRAWS)],
        *[f"xxhash64(word, {101 + i}) AS hc{i}" for i in range(_C_DRAWS)],
    )
    drawn = hashed.selectExpr(
        *keys,
        "weight",
        "bits",
        *[f"-{_log_uniforms(f'hr{i}')} AS r{i}" for i in range(_R_DRAWS)],
        *[f"ln(-{_log_uniforms(f'hc{i}')}) AS c{i}" for i in range(_C_DRAWS)],
    )
    ready = drawn.selectExpr("*", *[f"weight / r{i} AS w{i}" for i in range(_R_DRAWS)])
    smallest = ready.groupBy(*keys).agg(*[F.expr(_smallest(p)) for p in range(POSITIONS)])
    codes = [f"right(hex(xxhash64(s{p})), {_DIGITS})" for p in range(POSITIONS)]
    return smallest.selectExpr(*keys[:-1], f"concat({', '.join(f'lpad({c}, {_DIGITS}, "0")' for c in codes)}) AS fingerprint")


def likeness(a: str, b: str) -> Column:
    """The share of equal positions of two fingerprint columns, from 0 to 1."""
    same = " + ".join(
        f"int(substring({a}, {1 + _DIGITS * p}, {_DIGITS}) = substring({b}, {1 + _DIGITS * p}, {_DIGITS}))" for p in range(POSITIONS)
    )
    return F.expr(f"({same}) / {float(POSITIONS)}D")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and how alike neighbours are.

    The edited copy of a document has its second half replaced by as many characters from the start of
    the next document, in order of ``doc_id``; the last one is followed by the first. ``near_edited`` compares a
    document with its edited copy and ``near_next`` with the next document.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", text.alias("text"))
    order, count = number_rows(docs.select("doc_id", F.length("text").cast("long").alias("n_chars")), ["doc_id"], id_col="place")
    before = order.select(
        F.col("doc_id").alias("to"), F.floor(F.col("n_chars") / 2).cast("int").alias("half"), F.pmod(F.col("place") + 1, F.lit(max(count, 1))).alias("place")
    )
    lent = (
        docs.join(order.join(before, "place").select("doc_id", "to", "half"), "doc_id")
        .select(F.col("to").alias("doc_id"), F.col("doc_id").alias("next_id"), "half", F.expr("substring(text, 1, half)").alias("lent"))
    )
    edited = F.concat(F.expr("substring(text, 1, length(text) - half)"), "lent")
    pairs = docs.join(lent, "doc_id").select("doc_id", "next_id", "text", edited.alias("edited"))
    both = pairs.select(
        "doc_id",
        "next_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), "text"), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))).alias("copy"),
    ).select("doc_id", "next_id", "n_chars", "edited_sha256", "copy.*")
    prints = weighted_fingerprints(both, ["doc_id", "next_id", "n_chars", "edited_sha256", "is_edited"])
    known = freeze(
        prints.groupBy("doc_id", "next_id", "n_chars", "edited_sha256").agg(
            F.max(F.when(~F.col("is_edited"), F.col("fingerprint"))).alias("fingerprint"),
            F.max(F.when(F.col("is_edited"), F.col("fingerprint"))).alias("edited_fingerprint"),
        ),
        "fingerprints",
    )
    following = known.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return known.join(following, "next_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )

"""Mixing sources to target shares of words, by entropy balancing.

Every source has a target number of words. Among all document rates that meet it, the ones
closest to "each document once" in relative entropy are exponentially tilted in the document's
size: ``rate = min(max_copies, exp(tilt * size))``. The tilt of each source solves the convex
dual, by Newton steps that are kept inside a shrinking bracket. Rates are then rounded into
whole copies so that the words taken meet the target to within a few words.

Documents of one source and size have the same rate, so all of this runs on a table of
(source, size) cells with their document counts, however large one source is. Which
documents of a cell get the odd copy follows from a keyed hash, by way of row numbers that
are assigned over range partitions. Sums are taken over decimals, which add up to the
same total in any order, so a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rdfloom.operators.ids import number_rows
from rdfloom.session import freeze

SHARE = 1.5
WEIGHTS = (3, 1, 2)
MAX_COPIES = 2
SEED = 7
_WHITE = " \t\n\x0b\x0c\r"
_STEPS = 60
_CLOSE = 1e-7


def _exact_sum(value: Column) -> Column:
    return F.sum(value.cast("decimal(38,6)")).cast("double")


def source_targets(
    sizes: DataFrame, share: float = SHARE, weights: Sequence[int] = WEIGHTS, max_copies: int = MAX_COPIES
) -> DataFrame:
    """``source, source_size, target``: ``share`` of all words dealt to the sources by weight.

    ``sizes`` has ``source, source_size``. The weights repeat over the sources in code point order. A
    target stops at ``max_copies`` times its source's size, and the excess is dealt again by weight.
    """
    ranked, _ = number_rows(sizes, ["source"], id_col="rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    weighed = ranked.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * max_copies).alias("most"))
    level, full = 0.0, -1
    while True:
        above = F.col("weight") * F.lit(level) >= F.col("most") if full >= 0 else F.lit(False)
        words, held, free, now = weighed.agg(
            F.sum("source_size"), F.sum(F.when(above, F.col("most"))), F.sum(F.when(~above, F.col("weight"))), F.count_if(above)
        ).first()
        if now == full or not free:
            return weighed.select("source", "source_size", F.least(F.col("weight") * F.lit(level), F.col("most").cast("double")).alias("target"))
        level, full = (share * (words or 0) - (held or 0)) / free, now


def _tilts(cells: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """``source, target, scale, tilt``: the tilt per ``scale`` words that meets each source's target."""
    words, size = F.col("docs") * F.col("size"), F.col("size") / F.col("scale")
    shape = cells.where("size > 0").groupBy("source").agg(
        (F.sum(words) / F.sum("docs")).alias("scale"), F.min("size").alias("least"), F.sum(words).alias("words")
    )
    top = F.lit(log(max_copies)) * F.col("scale") / F.col("least")
    state = freeze(
        targets.join(shape, "source").select(
            "source",
            "target",
            "scale",
            # At the top every document is taken as often as it may be.
            F.when(F.col("target") >= F.col("words") * max_copies, top).otherwise(0.0).alias("tilt"),
            F.when(F.col("target") < F.col("words"), F.lit(float("-inf"))).otherwise(0.0).alias("low"),
            F.when(F.col("target") < F.col("words"), F.lit(0.0)).otherwise(top).alias("high"),
            F.lit(1.0).alias("off"),
        ),
        "tilts",
    )
    for _ in range(_STEPS):
        rate = F.exp(F.col("tilt") * size)
        sums = (
            cells.where("size > 0")
            .join(state.select("source", "scale", "tilt"), "source")
            .groupBy("source")
            .agg(
                _exact_sum(words * F.least(rate, F.lit(float(max_copies)))).alias("taken"),
                _exact_sum(F.when(rate < max_copies, words * size * rate).otherwise(0.0)).alias("slope"),
            )
        )
        gap = F.col("taken") - F.col("target")
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - gap / F.nullif("slope", F.lit(0.0))
        close = F.abs(gap) <= F.col("target") * _CLOSE
        state = freeze(
            state.join(sums, "source")
            .withColumns({"low": low, "high": high, "newton": newton, "off": F.when(close, 0.0).otherwise(F.abs(gap)), "close": close})
            .select(
                "source",
                "target",
                "scale",
                F.when(F.col("close"), F.col("tilt"))
                .when((F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high")), F.col("newton"))
                .otherwise((F.col("low") + F.col("high")) / 2)
                .alias("tilt"),
                "low",
                "high",
                "off",
            ),
            "tilts",
        )
        if not state.agg(F.max("off")).first()[0]:
            break
    return state.select("source", "target", "scale", "tilt")


def _cell_copies(cells: DataFrame, tilts: DataFrame, max_copies: int, seed: int) -> DataFrame:
    """``cells`` plus ``copies``, the whole number of copies its documents get together.

    Rates are rounded down first. What is then missing of the target is filled with one more copy
    in some cells, taken in random order with a preference for large remainders, as long as they fit.
    """
    wanted = F.round(F.col("docs") * F.least(F.exp(F.col("tilt") * F.col("size") / F.col("scale")), F.lit(float(max_copies))), 6)
    chance = F.pmod(F.xxhash64("source", "size", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    known = cells.join(tilts, "source", "left").withColumn("wanted", F.coalesce(wanted, F.col("docs").cast("double")))
    state = freeze(
        known.select(
            *cells.columns,
            "target",
            F.floor("wanted").alias("copies"),
            (chance - (F.col("wanted") - F.floor("wanted"))).alias("turn"),
            (F.floor("wanted") < F.col("docs") * max_copies).alias("open"),
        ),
        "copies",
    )
    while True:
        missing = state.groupBy("source").agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("missing"))
        fits = F.col("open") & (F.col("size") > 0) & (F.col("size") <= F.col("missing"))
        turns = Window.partitionBy("source", "fits").orderBy("turn", "size")
        filled = state.join(missing, "source").withColumn("fits", F.coalesce(fits, F.lit(False)))
        more = F.col("fits") & (F.sum("size").over(turns) <= F.col("missing"))
        state = freeze(
            filled.withColumn("more", more).select(
                *cells.columns,
                "target",
                (F.col("copies") + F.col("more").cast("long")).alias("copies"),
                "turn",
                (F.col("open") & ~F.col("more")).alias("open"),
                "more",
            ),
            "copies",
        )
        if not state.agg(F.max("more")).first()[0]:
            return state.select(*cells.columns, "copies")
        state = state.drop("more")


def mix_sources(
    docs: DataFrame,
    share: float = SHARE,
    weights: Sequence[int] = WEIGHTS,
    max_copies: int = MAX_COPIES,
    seed: int = SEED,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """``doc_id, size, source_size, target, copies``: how often the mix takes each row of ``docs``.

    ``size`` is the text's number of words between ASCII white space; a null text has none. A null
    source is a source of its own, behind all others. Texts without words are taken once and count for
    nothing. Repeated rows are dealt with one by one. An empty table gives an empty result. Other
    columns of ``docs`` are ignored.
    """
    # Split, not matched one by one: that takes time in the square of a text's length.
    body = F.btrim(F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit(_WHITE))
    size = F.when(body == "", 0).otherwise(F.size(F.split(body, r"[\x20\x09-\x0D]+"))).cast("long")
    # The prefix keeps the code point order and puts null last, under a name no source has.
    named = F.coalesce(F.concat(F.lit("0"), F.col(source).cast("string")), F.lit("1"))
    rows = docs.select(F.col(key).alias("doc_id"), named.alias("source"), size.alias("size"))
    numbered, _ = number_rows(
        rows.withColumn("draw", F.xxhash64("doc_id", F.lit(seed))), ["source", "size", "draw", "doc_id"], id_col="row"
    )
    cells = freeze(
        numbered.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs"), F.min("row").alias("first")), "cells"
    )
    sizes = cells.groupBy("source").agg(F.sum(F.col("docs") * F.col("size")).alias("source_size"))
    targets = freeze(source_targets(sizes, share, weights, max_copies), "targets")
    copies = _cell_copies(cells, _tilts(cells, targets, max_copies), max_copies, seed)
    odd = (F.col("row") - F.col("first") < F.col("copies") % F.col("docs")).cast("long")
    return (
        numbered.join(copies.join(targets, "source"), ["source", "size"])
        .select("doc_id", "size", "source_size", "target", (F.floor(F.col("copies") / F.col("docs")) + odd).alias("copies"))
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the words that a mix of 150% of all words takes from each."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.withColumn("taken", F.col("copies") * F.col("size"))

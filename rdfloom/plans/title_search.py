"""Titles found in spite of typing errors.

A title is cut into one part more than the edits allowed. Whatever the edits are, at least one part stays whole, and stands in the
misspelt term no further from its place than the edits before it can push it. So each title is indexed by its few parts,
each term looks up a few of its substrings, and only what meets there is compared letter by letter. That costs the same
few rows for a title of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _part(text: Column, length: Column, at: int, parts: int, shift: int = 0) -> tuple[Column, Column, Column]:
    """Key, start and size of part ``at`` of a title of ``length`` characters, read from ``text`` at ``shift`` from there."""
    longer = length % parts  # the last parts are one character longer where the length does not divide
    start = at * F.floor(length / parts) + F.greatest(F.lit(0), at - parts + longer) + shift
    size = F.floor(length / parts) + F.when(at >= parts - longer, 1).otherwise(0)
    return F.xxhash64(length.cast("int"), F.lit(at), F.substring(text, start.cast("int") + 1, size.cast("int"))), start, size


def similar_titles(terms: DataFrame, titles: DataFrame, *, edits: int = 2) -> DataFrame:
    """``term, title, edits``: every distinct title at most ``edits`` edits away from each distinct term.

    An edit inserts, deletes or replaces one character. A to Z equal a to z; all else counts as written. ``terms`` has the
    column ``term``, ``titles`` the column ``title``. Nulls match nothing; empty strings take part like all others.
    """
    asked = terms.select("term").where("term IS NOT NULL").distinct().withColumn("asked", F.translate("term", _UPPER, _LOWER))
    named = titles.select("title").where("title IS NOT NULL").distinct().withColumn("named", F.translate("title", _UPPER, _LOWER))
    parts = edits + 1
    length = F.char_length("named")
    index = named.select("named").distinct().select(
        "named", F.explode(F.array(*(_part(F.col("named"), length, at, parts)[0] for at in range(parts)))).alias("key")
    )
    keys = []
    for longer in range(-edits, edits + 1):
        length = F.char_length("asked") - longer
        for at in range(parts):
            for shift in range(-at, at + 1):
                if abs(longer - shift) <= edits - at:
                    key, start, size = _part(F.col("asked"), length, at, parts, shift)
                    keys.append(F.when((length >= 0) & (start >= 0) & (start + size <= F.char_length("asked")), key))
    lookups = asked.select("asked").distinct().select("asked", F.explode(F.array_distinct(F.array_compact(F.array(*keys)))).alias("key"))
    found = (
        lookups.join(index, "key")
        .select("asked", "named", F.levenshtein("asked", "named", edits).alias("edits"))
        .where("edits >= 0")
        .distinct()
    )
    return found.join(asked, "asked").join(named, "named").select("term", "title", "edits")


def search_pages(terms: DataFrame, pages: DataFrame, *, edits: int = 2) -> DataFrame:
    """``term, dbpedia, title, edits``: the pages whose title is at most ``edits`` edits away from each distinct term."""
    return similar_titles(terms, pages, edits=edits).join(pages.select("dbpedia", "title"), "title").select("term", "dbpedia", "title", "edits")

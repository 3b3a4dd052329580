"""Triple-level operators: parse dump lines, keep the import's predicates,
drop excluded namespaces and quarantine lines that do not parse."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rdfloom import vocab
from rdfloom.functions.triples import (
    FIELDS_SQL,
    TRIPLE_INLINE_SQL,
    fields_of_rewrite,
    rewrite_line,
    unparsed_reason,
)

TRIPLE_COLUMNS = ("subject", "predicate", "object", "is_literal", "lang", "datatype")


def parse_triples(lines: DataFrame) -> DataFrame:
    """Parse each ``value`` line into ``subject, predicate, object, is_literal, lang, datatype``.

    Other columns of ``lines`` (such as ``dump``) are kept in front. Lines that
    do not parse yield no row. Each line is matched by the regex once: the rewrite
    is projected first and the typed triple comes out of a generator, which keeps
    the optimizer from copying the regex into a filter.
    """
    keep = [c for c in lines.columns if c != "value"]
    rewritten = lines.select(*keep, "value", rewrite_line(F.col("value")).alias("_rw"))
    fielded = rewritten.selectExpr(*keep, f"{FIELDS_SQL} AS _f")
    return fielded.selectExpr(*keep, TRIPLE_INLINE_SQL)


def any_contains(value: Column, needles: Iterable[str]) -> Column:
    return reduce(lambda a, b: a | b, [value.contains(n) for n in needles])


def mentions_predicate(value: Column, predicates: Sequence[str]) -> Column:
    """Cheap prefilter: a line whose parsed predicate is one of these contains it in brackets."""
    return any_contains(value, [f"<{p}>" for p in predicates])


def select_triples(
    lines: DataFrame,
    predicates: Sequence[str],
    *,
    literal: bool | None = None,
    excluded: Sequence[str] = (),
) -> DataFrame:
    """Triples of ``lines`` with one of ``predicates``.

    ``literal`` keeps only literal (True) or IRI (False) objects. ``excluded``
    drops lines containing any of these substrings, whether or not they parse.
    """
    value = F.col("value")
    kept = lines
    if excluded:
        kept = kept.where(~any_contains(value, excluded))
    kept = kept.where(mentions_predicate(value, predicates))
    triples = parse_triples(kept).where(F.col("predicate").isin(list(predicates)))
    if literal is not None:
        triples = triples.where(F.col("is_literal") == F.lit(literal))
    return triples


def filter_predicate(
    triples: DataFrame, predicates: Sequence[str] = vocab.IMPORT_PREDICATES
) -> DataFrame:
    """Keep triples whose parsed predicate is exactly one of ``predicates``."""
    return triples.where(F.col("predicate").isin(list(predicates)))


def exclude_namespaces(
    tagged_lines: DataFrame,
    exclusions: Mapping[str, Sequence[str]] = vocab.EXCLUDED_NAMESPACES,
) -> DataFrame:
    """Drop ``dump, value`` lines that contain a namespace excluded for their dump.

    The test is a case-sensitive substring test on the whole raw line.
    """
    dump, value = F.col("dump"), F.col("value")
    dropped = [
        (dump == F.lit(name)) & any_contains(value, prefixes)
        for name, prefixes in exclusions.items()
        if prefixes
    ]
    if not dropped:
        return tagged_lines
    return tagged_lines.where(~reduce(lambda a, b: a | b, dropped))


def unparsed_lines(tagged_lines: DataFrame) -> DataFrame:
    """Lines that do not parse as triples, with ``reason``: blank, comment or malformed."""
    value = F.col("value")
    fields = fields_of_rewrite(rewrite_line(value), value)
    return tagged_lines.where(fields.isNull()).select(
        *[c for c in tagged_lines.columns], unparsed_reason(value).alias("reason")
    )

"""Column expressions that parse one N-Triples line.

A line is a triple when it matches ``TRIPLE_PATTERN``: a bracketed subject and
predicate, then a bracketed IRI object or a quoted literal with an optional
language tag or datatype, then a dot. Subject, predicate, IRI object and
datatype hold no ``>`` and no white space; the literal is taken raw, with its
backslash escapes as written. Anything else (comments, blank lines, blank-node
subjects, truncated lines, a missing final dot) does not parse.

The line is matched once: a single ``regexp_replace`` rewrites a matching line
into its six fields joined by tabs, behind a marker character, and a ``split``
takes them apart. The literal goes last, so tabs inside it stay in it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Groups: 1 subject, 2 predicate, 3 IRI object, 4 literal, 5 language tag, 6 datatype.
TRIPLE_PATTERN = (
    r"(?s)^\s*<([^>\s]+)>\s+<([^>\s]+)>\s+"
    r'(?:<([^>\s]+)>|"(.*)"(?:@([A-Za-z0-9-]+)|\^\^<([^>\s]+)>)?)'
    r"\s*\.\s*\z"
)

# A character no parsed line starts with: a triple starts with white space or '<'.
_MARK = "\u0001"
_REWRITE = _MARK + "$1\t$2\t$3\t$5\t$6\t$4"

FIELDS = ("subject", "predicate", "iri", "lang", "datatype", "literal")


def rewrite_line(value: Column) -> Column:
    """The line rewritten as marker + tab-joined fields; unchanged when it does not parse."""
    return F.regexp_replace(value, TRIPLE_PATTERN, _REWRITE)


def fields_of_rewrite(rewritten: Column, value: Column) -> Column:
    """The six raw fields of a rewritten line as an array, or null when the line did not parse.

    A line that does not match is left unchanged by the rewrite, so it carries the
    marker only if it already began with it, which no triple does.
    """
    parsed = rewritten.startswith(_MARK) & ~value.startswith(_MARK)
    return F.when(parsed, F.split(F.substring(rewritten, 2, 1 << 30), "\t", len(FIELDS)))


# The same two steps as SQL expression text over columns ``value`` and ``_rw``
# (the rewritten line) and ``_f`` (the field array); planning one expression
# string is far cheaper on the Python side than building the column tree.
FIELDS_SQL = (
    "CASE WHEN startswith(_rw, '\\u0001') AND NOT startswith(value, '\\u0001') "
    "THEN split(substring(_rw, 2), '\\t', 6) END"
)
TRIPLE_INLINE_SQL = (
    "inline(CASE WHEN _f IS NOT NULL THEN array(named_struct("
    "'subject', _f[0], "
    "'predicate', _f[1], "
    "'object', CASE WHEN _f[2] = '' THEN _f[5] ELSE _f[2] END, "
    "'is_literal', _f[2] = '', "
    "'lang', nullif(_f[3], ''), "
    "'datatype', nullif(_f[4], ''))) END)"
)


def unparsed_reason(value: Column) -> Column:
    """Coarse reason a line does not parse: blank, comment or malformed."""
    return (
        F.when(value.rlike(r"^\s*$"), F.lit("blank"))
        .when(value.rlike(r"^\s*#"), F.lit("comment"))
        .otherwise(F.lit("malformed"))
    )

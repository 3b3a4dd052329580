"""Line parsing against a brute-force Python parse of the same statement rule."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from rdfloom.functions.triples import unparsed_reason
from rdfloom.operators.triples import exclude_namespaces, parse_triples, unparsed_lines

STATEMENT = re.compile(
    r'^[ \t\r\f\v\n]*<([^>\s]+)>[ \t\r\f\v\n]+<([^>\s]+)>[ \t\r\f\v\n]+'
    r'(?:<([^>\s]+)>|"(.*)"(?:@([A-Za-z0-9-]+)|\^\^<([^>\s]+)>)?)[ \t\r\f\v\n]*\.[ \t\r\f\v\n]*$',
    re.S,
)


def brute_parse(line: str):
    m = STATEMENT.match(line)
    if not m:
        return None
    s, p, o, lit, lang, dt = m.groups()
    if o is not None:
        return (s, p, o, False, None, None)
    return (s, p, lit, True, lang or None, dt or None)


# Lines covering well-formed and broken statements; the names are made up for the test.
LINES = [
    "<http://x/a> <http://x/p> <http://x/b> .",
    "  <http://x/a>\t<http://x/p>   <http://x/b>\t.  ",
    "<http://x/a> <http://x/p> <http://x/b> .\r",
    '<http://x/a> <http://x/p> "plain" .',
    '<http://x/a> <http://x/p> ""@en .',
    '<http://x/a> <http://x/p> "Bach \\"JS\\""@en .',
    '<http://x/a> <http://x/p> "G\\u00F6del"@en-GB .',
    '<http://x/a> <http://x/p> "tab\there"@de .',
    '<http://x/a> <http://x/p> "12"^^<http://www.w3.org/2001/XMLSchema#integer> .',
    '<http://x/a> <http://x/p> "a > < b"@en .',
    '<http://x/a> <http://x/p> "raw café 日本" .',
    "<http://x/a> <http://x/p> <http://x/b>",
    "<http://x/a> <http://x/p>",
    "# <http://x/a> <http://x/p> <http://x/b> .",
    "",
    "   ",
    "_:b1 <http://x/p> <http://x/b> .",
    "<http://x/a b> <http://x/p> <http://x/b> .",
    "<http://x/a> <http://x/p> <http://x/b> . extra",
    "\u0001<http://x/a> <http://x/p> <http://x/b> .",
    "<http://x/a><http://x/p><http://x/b>.",
    '<http://x/a> <http://x/p> "unterminated .',
    '<http://x/a> <http://x/p> "x"@ .',
]


def test_parse_matches_brute_force(spark):
    df = spark.createDataFrame([(line,) for line in LINES], "value string")
    got = Counter(tuple(r) for r in parse_triples(df).collect())
    want = Counter(t for t in (brute_parse(line) for line in LINES) if t is not None)
    assert got == want


def test_unparsed_lines_account_for_the_rest(spark):
    df = spark.createDataFrame([("d", line) for line in LINES], "dump string, value string")
    parsed = parse_triples(df).count()
    bad = unparsed_lines(df).collect()
    assert parsed + len(bad) == len(LINES)
    assert {r["value"] for r in bad} == {line for line in LINES if brute_parse(line) is None}
    reasons = {r["value"]: r["reason"] for r in bad}
    assert reasons[""] == "blank" and reasons["   "] == "blank"
    assert reasons["# <http://x/a> <http://x/p> <http://x/b> ."] == "comment"
    assert reasons["<http://x/a> <http://x/p>"] == "malformed"


def test_reason_of_whitespace_only_line(spark):
    df = spark.createDataFrame([("\t \r",)], "value string")
    assert df.select(unparsed_reason(F.col("value"))).first()[0] == "blank"


def test_namespace_exclusion_is_per_dump(spark):
    file_line = "<http://dbpedia.org/resource/File:x.jpg> <http://x/p> <http://x/b> ."
    cat_line = "<http://x/a> <http://x/p> <http://dbpedia.org/resource/Category:X> ."
    rows = [
        ("labels_en", file_line),
        ("labels_en", cat_line),
        ("page_links_en", cat_line),
        ("page_links_en", "# mentions http://dbpedia.org/resource/File: in a comment"),
        ("instance_types_en", file_line),
    ]
    df = spark.createDataFrame(rows, "dump string, value string")
    kept = Counter(tuple(r) for r in exclude_namespaces(df).collect())
    assert kept == Counter([("labels_en", cat_line), ("instance_types_en", file_line)])


def test_other_line_ends_do_not_get_into_the_object(spark):
    line = '<http://a/s> <http://a/p> "y" .'
    rows = spark.createDataFrame([(line + end,) for end in ("\r", "\u0085", "\u2028")], "value string")
    assert [r["object"] for r in parse_triples(rows).collect()] == ["y"]

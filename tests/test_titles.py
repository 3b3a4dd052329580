"""Title decoding against a brute-force form decoder."""

from __future__ import annotations

import re
import urllib.parse

import pytest
from pyspark.sql import functions as F

from rdfloom.functions.titles import category_title, class_title, form_decode


def brute_decode(text):
    if text is None:
        return None
    if re.search(r"%(?![0-9A-Fa-f]{2})", text):
        return ""
    return urllib.parse.unquote_plus(text, encoding="utf-8", errors="replace")


DECODE_CASES = [
    "C++",
    "100% pure",
    "Caf%C3%A9",
    "%zz",
    "%",
    "50%",
    "%+1",
    "%2B%2B",
    "a_b%5F",
    "Bach \\\"JS\\\"",
    "G\\u00F6del",
    "raw café",
    "",
    " ",
    "%e9%C3%a9",
    None,
]


@pytest.mark.parametrize("text", DECODE_CASES)
def test_form_decode(spark, text):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(form_decode(F.col("v"))).first()[0] == brute_decode(text)


@pytest.mark.parametrize(
    "iri, title",
    [
        ("http://dbpedia.org/resource/Category:German_composers", "German composers"),
        ("http://dbpedia.org/resource/Category:C%2B%2B_family", "C++ family"),
        ("http://dbpedia.org/resource/Category:Under%5Fscore", "Under_score"),
        ("http://dbpedia.org/resource/Category:Caf%C3%A9s", "Cafés"),
        ("http://dbpedia.org/resource/Category:100%_lost", ""),
        ("http://dbpedia.org/resource/Category:A_Category:B", "A Category:B"),
        ("http://dbpedia.org/resource/Misc", ""),
        ("http://dbpedia.org/resource/Category:", ""),
    ],
)
def test_category_title(spark, iri, title):
    df = spark.createDataFrame([(iri,)], "v string")
    assert df.select(category_title(F.col("v"))).first()[0] == title


@pytest.mark.parametrize(
    "iri, title",
    [
        ("http://dbpedia.org/ontology/SoccerPlayer", "SoccerPlayer"),
        ("http://www.w3.org/2002/07/owl#Thing", "Thing"),
        ("http://dbpedia.org/ontology/Lost_thing", "Lost thing"),
        ("http://types.example.net/onto#Big_%C3%A9", "Big é"),
        ("http://types.example.net/onto/", ""),
        ("http://types.example.net/onto#", ""),
        ("http://types.example.net/onto/50%_off", ""),
    ],
)
def test_class_title(spark, iri, title):
    df = spark.createDataFrame([(iri,)], "v string")
    assert df.select(class_title(F.col("v"))).first()[0] == title

"""Shared fixtures: one local Spark session, the test-data folder and small hand-written dumps."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

R = "http://dbpedia.org/resource/"
W = "http://en.wikipedia.org/wiki/"
PREFIXES = {
    "r:": R,
    "w:": W,
    "dbo:": "http://dbpedia.org/ontology/",
    "foaf:": "http://xmlns.com/foaf/0.1/",
    "rdf:": "http://www.w3.org/1999/02/22-rdf-syntax-ns#",
    "rdfs:": "http://www.w3.org/2000/01/rdf-schema#",
    "dct:": "http://purl.org/dc/terms/",
    "skos:": "http://www.w3.org/2004/02/skos/core#",
    "owl:": "http://www.w3.org/2002/07/owl#",
}


def expand(line: str) -> str:
    """Replace ``<prefix:`` shorthand with the full IRI."""
    for prefix, iri in PREFIXES.items():
        line = line.replace("<" + prefix, "<" + iri)
    return line


def iri(short: str) -> str:
    for prefix, full in PREFIXES.items():
        if short.startswith(prefix):
            return full + short[len(prefix):]
    return short


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("rdfloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="rdfloom-test-checkpoints-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="rdfloom-test-")


def write_dumps(folder: str, dumps: dict[str, list[str]], suffix: str = ".nt") -> str:
    """Write each dump's lines (shorthand expanded) to ``folder/<name><suffix>``."""
    import bz2

    os.makedirs(folder, exist_ok=True)
    for name, lines in dumps.items():
        text = "".join(expand(line) + "\n" for line in lines).encode("utf-8")
        path = os.path.join(folder, name + suffix)
        if suffix.endswith(".bz2"):
            with bz2.open(path, "wb") as out:
                out.write(text)
        else:
            with open(path, "wb") as out:
                out.write(text)
    return folder


# A small import with every behaviour the graph depends on; the names are made up for the test.
GOLDEN_DUMPS = {
    "wikipedia_links_en": [
        "# a comment line",
        "<w:Ada> <foaf:primaryTopic> <r:Ada> .",
        "<r:Ada> <foaf:isPrimaryTopicOf> <w:Ada> .",
        "<w:Bach> <foaf:primaryTopic> <r:Bach> .",
        "<w:C++> <foaf:primaryTopic> <r:C++> .",
        "<w:Pure> <foaf:primaryTopic> <r:Pure> .",
        "<w:Solo> <foaf:primaryTopic> <r:Solo> .",
        "<w:File:Ada.jpg> <foaf:primaryTopic> <r:File:Ada.jpg> .",
    ],
    "labels_en": [
        '<r:Ada> <rdfs:label> "Ada Lovelace"@en .',
        '<r:Ada> <rdfs:label> "Ada"@en .',
        '<r:Bach> <rdfs:label> "Bach \\"JS\\""@en .',
        '<r:C++> <rdfs:label> "C++"@en .',
        '<r:Pure> <rdfs:label> "100% pure"@en .',
        '<r:Ghost> <rdfs:label> "50% off"@en .',
        '<r:Empty> <rdfs:label> ""@en .',
        '<r:Named> <rdfs:label> "Caf%C3%A9"@en .',
        '<r:Zug> <rdfs:label> "Zug"@de .',
        '<r:File:Ada.jpg> <rdfs:label> "File:Ada.jpg"@en .',
        '# <r:Hidden> <rdfs:label> "Hidden"@en .',
    ],
    "page_links_en": [
        "<r:Ada> <dbo:wikiPageWikiLink> <r:Bach> .",
        "<r:Ada> <dbo:wikiPageWikiLink> <r:Bach> .",
        "<r:Bach> <dbo:wikiPageWikiLink> <r:Bach> .",
        "<r:Named> <dbo:wikiPageWikiLink> <r:C++> .",
        "<r:Ada> <dbo:wikiPageWikiLink> <r:Ghost> .",
        "<r:Ghost> <dbo:wikiPageWikiLink> <r:Ada> .",
        "<r:Ada> <dbo:wikiPageWikiLink> <r:File:Ada.jpg> .",
        "<r:Ada> <dbo:wikiPageWikiLink> <r:Category:People> .",
        "<r:Ada> <dbo:wikiPageWikiLink>",
    ],
    "article_categories_en": [
        "<r:Ada> <dct:subject> <r:Category:People> .",
        "<r:Bach> <dct:subject> <r:Category:German_composers> .",
        "<r:C++> <dct:subject> <r:Category:C%2B%2B_family> .",
        "<r:Ghost> <dct:subject> <r:Category:100%_lost> .",
        "<r:Solo> <dct:subject> <r:Misc> .",
    ],
    "skos_categories_en": [
        "<r:Category:German_composers> <skos:broader> <r:Category:People> .",
        "<r:Category:People> <skos:broader> <r:Category:Root> .",
        '<r:Category:People> <skos:prefLabel> "People"@en .',
    ],
    "instance_types_en": [
        "<r:Ada> <rdf:type> <dbo:Person> .",
        "<r:Bach> <rdf:type> <dbo:Person> .",
        "<r:Ada> <rdf:type> <owl:Thing> .",
        "<r:Ghost> <rdf:type> <dbo:Lost_thing> .",
    ],
}


@pytest.fixture()
def golden_dir(scratch: str) -> str:
    return write_dumps(os.path.join(scratch, "dumps"), GOLDEN_DUMPS)

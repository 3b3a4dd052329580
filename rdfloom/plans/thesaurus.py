"""A graph of one thesaurus dump: every concept a node, every relation between two concepts an edge."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfloom import vocab
from rdfloom.functions.titles import form_decode
from rdfloom.operators.ids import assign_ids
from rdfloom.operators.lookup import resolve
from rdfloom.operators.triples import select_triples
from rdfloom.sinks.graph_tsv import write_graph_tsv


@dataclass(frozen=True)
class Relation:
    """The relationship a predicate stands for; ``inverse`` ones start at the triple's object."""

    type: str
    inverse: bool = False


def import_thesaurus(
    lines: DataFrame,
    out_dir: str,
    *,
    title_predicate: str,
    relations: Mapping[str, Relation],
    label: str = vocab.CATEGORY,
    excluded: Sequence[str] = (),
) -> DataFrame:
    """Write the nodes and relationships of ``lines`` under ``out_dir``; return the relationships with both ends.

    Nodes are all subjects and IRI objects of the given predicates, numbered from 0 in byte order. A node's title
    is its least one that decodes and is not empty. Repeated relationships and self-loops stay.
    """
    titled = select_triples(lines, [title_predicate], literal=True, excluded=excluded)
    related = select_triples(lines, list(relations), literal=False, excluded=excluded)
    none = F.lit(None).cast("string").alias("title")
    keys = (
        titled.select(F.col("subject").alias("dbpedia"), F.nullif(form_decode(F.col("object")), F.lit("")).alias("title"))
        .unionByName(related.select(F.col("subject").alias("dbpedia"), none))
        .unionByName(related.select(F.col("object").alias("dbpedia"), none))
    )
    block = assign_ids(keys.groupBy("dbpedia").agg(F.min("title").alias("title")), "dbpedia")
    nodes = block.frame.select("id", F.lit(label).alias("label"), "dbpedia", "title")
    write_graph_tsv(nodes, f"{out_dir}/nodes", vocab.CATEGORY_NODES_HEADER, vocab.BLOCK_NODE_COLUMNS)

    inverse = F.col("predicate").isin([p for p, r in relations.items() if r.inverse])
    names = F.create_map(*[F.lit(x) for p, r in relations.items() for x in (p, r.type)])
    pairs = related.select(
        names[F.col("predicate")].alias("type"),
        F.when(inverse, F.col("object")).otherwise(F.col("subject")).alias("start_dbpedia"),
        F.when(inverse, F.col("subject")).otherwise(F.col("object")).alias("end_dbpedia"),
    )
    edges = resolve(pairs, "start_dbpedia", block, "start", carry={"title": "start_title"})
    edges = resolve(edges, "end_dbpedia", block, "end", carry={"title": "end_title"})
    edges = edges.select("start", "end", "type", "start_dbpedia", "end_dbpedia", "start_title", "end_title")
    write_graph_tsv(edges, f"{out_dir}/rels", vocab.RELS_HEADER, vocab.REL_COLUMNS)
    return edges

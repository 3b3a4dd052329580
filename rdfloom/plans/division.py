"""Dividing an imported graph: a self-contained graph per main topic, or equal parts for several loaders."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfloom import vocab
from rdfloom.operators.ids import number_rows
from rdfloom.plans.graph import PropertyGraph
from rdfloom.session import arrange, freeze
from rdfloom.sinks.graph_tsv import write_tables_apart

log = logging.getLogger(__name__)

_LABELS = {"page": vocab.PAGE, "category": vocab.CATEGORY, "ontology": vocab.ONTOLOGY}  # in the order of their ids
_TYPES = {"page": vocab.HAS_LINK, "category": vocab.HAS_CATEGORY, "ontology": vocab.HAS_ONTOLOGY}


def _all_nodes(graph: PropertyGraph) -> DataFrame:
    """``id, label, dbpedia, wikipedia, title`` of every node."""
    columns = ("id", "label", "dbpedia", "title")
    others = graph.categories.categories.frame.select(*columns).unionByName(graph.ontology.classes.frame.select(*columns))
    return graph.pages.pages.frame.select(*columns, "wikipedia").unionByName(others, allowMissingColumns=True)


def _tables(nodes: DataFrame, rels: DataFrame) -> dict[str, tuple[DataFrame, str, tuple[str, ...]]]:
    """The six tables of divided ``nodes`` and ``rels``, as ``write_tables_apart`` takes them."""
    tables = {}
    for kind, label in _LABELS.items():
        folder, _, header = vocab.GRAPH_TABLES[f"{kind}_nodes"]
        columns = vocab.PAGE_NODE_COLUMNS if kind == "page" else vocab.BLOCK_NODE_COLUMNS
        tables[folder] = nodes.where(F.col("label") == label), header, columns
        folder, _, header = vocab.GRAPH_TABLES[f"{kind}_rels"]
        tables[folder] = rels.where(F.col("type") == _TYPES[kind]), header, vocab.REL_COLUMNS
    return tables


def split_by_topic(graph: PropertyGraph, topics: DataFrame, out_dir: str) -> DataFrame:
    """``topic, start, end, type, start_dbpedia, end_dbpedia``: the relationships of one self-contained graph per topic.

    ``topics`` has ``dbpedia, topic``: the topics of each page; null is a topic, too. A topic's graph holds its pages, the
    categories and classes of these pages, and every relationship between two of these nodes, repeats and self-loops
    included. Ids start at 0 in each graph: pages, categories, classes, each in byte order of the IRI. The six tables of a topic are
    written to ``<out_dir>/topic=<IRI>/table=<name>``.
    """
    edges = freeze(graph.edges().select("start", "end", "type", "start_label"), "edges")
    pages = graph.pages.pages.frame.select("id", "dbpedia")
    # Joins pass over nulls, so pages without a topic have an empty one on the way.
    placed = topics.select("dbpedia", F.coalesce("topic", F.lit("")).alias("topic")).distinct().join(pages, "dbpedia").select("topic", "id")
    placed = freeze(placed, "topic-pages")
    above = edges.where(F.col("start_label") != vocab.PAGE).join(placed.withColumnRenamed("id", "end"), "end")
    members = placed.unionByName(above.select("topic", F.col("start").alias("id")).distinct())

    # The graph's own ids are in the order wanted, so they decide it here as well.
    numbered, _ = number_rows(members.join(_all_nodes(graph), "id").withColumnRenamed("id", "known"), ["topic", "known"])
    firsts = freeze(numbered.groupBy("topic").agg(F.min("id").alias("first")), "topics")
    nodes = freeze(numbered.join(firsts, "topic").withColumn("id", F.col("id") - F.col("first")).drop("first"), "topic-nodes")
    # Ends come first: they are pages mostly, which have few topics, while a category may belong to all.
    ends = nodes.select("topic", F.col("known").alias("end"), F.col("id").alias("new_end"), F.col("dbpedia").alias("end_dbpedia"))
    starts = nodes.select("topic", F.col("known").alias("start"), F.col("id").alias("new_start"), F.col("dbpedia").alias("start_dbpedia"))
    topic = F.nullif("topic", F.lit("")).alias("topic")
    rels = freeze(
        edges.join(ends, "end")
        .join(starts, ["topic", "start"])
        .select(topic, F.col("new_start").alias("start"), F.col("new_end").alias("end"), "type", "start_dbpedia", "end_dbpedia"),
        "topic-edges",
    )
    named = nodes.withColumn("topic", topic)
    write_tables_apart(_tables(named, rels), firsts.select(topic), out_dir)
    return rels


def _tallies(parts: int) -> list[str]:
    """The columns that count a node's links to each part."""
    return [f"to_{part}" for part in range(parts)]


def _standing(tally: DataFrame, parts: int) -> DataFrame:
    """``id, part, inside, to, gain``: how many links of a node stay in its part, and where else it has most."""
    counts = list(enumerate(_tallies(parts)))
    inside = sum(F.when(F.col("part") == part, F.col(name)).otherwise(0) for part, name in counts)
    others = [
        F.when((F.col("part") != part) & (F.col(name) > 0), F.struct(F.col(name).alias("weight"), F.xxhash64("id", F.lit(part)).alias("draw"), F.lit(part).alias("there")))
        for part, name in counts
    ]
    found = tally.select("id", "part", inside.alias("inside"), F.array_max(F.array(*others)).alias("best"))
    return found.select("id", "part", "inside", F.col("best.there").alias("to"), (F.col("best.weight") - F.col("inside")).alias("gain"))


def _exchange(standing: DataFrame, turn: int) -> DataFrame:
    """``id, part, now``: nodes that change places with one of the part they go to, as long as both together gain by it.

    Half of all nodes may move in a turn, so that neighbours don't keep passing each other.
    """
    willing = standing.where(F.col("to").isNotNull() & (F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(2)) == 0))
    ranked, _ = number_rows(willing.select("id", "part", "to", "gain", (-F.col("gain")).alias("loss")), ["part", "to", "loss", "id"], id_col="place")
    firsts = freeze(ranked.groupBy("part", "to").agg(F.min("place").alias("first")), "ways")
    ranked = ranked.join(F.broadcast(firsts), ["part", "to"]).withColumn("place", F.col("place") - F.col("first"))  # a row per pair of parts
    partners = ranked.select(F.col("part").alias("to"), F.col("to").alias("part"), "place", F.col("gain").alias("other_gain"))
    return ranked.join(partners, ["part", "to", "place"]).where("gain + other_gain > 0").select("id", "part", F.col("to").alias("now"))


def divide_nodes(ids: DataFrame, links: DataFrame, parts: int, *, least_gain: float = 0.003) -> DataFrame:
    """``id, part``: the nodes divided into equal ``parts``, numbered from 0, so that few links run between them.

    ``ids`` has the column ``id``, gapless from 0; ``links`` has ``start, end``, where repeats count each time. Nodes are dealt out in turn
    first and then only change places in pairs, so part sizes differ by one at most. It ends once a turn brings less than
    ``least_gain`` of all links inside a part.

    Every node keeps count of its links to each part. Only nodes that move tell their neighbours, so a turn sends as much as
    these have links, and the links themselves stay where they are.
    """
    names = _tallies(parts)
    both = links.select("start", "end").unionByName(links.select(F.col("end").alias("start"), F.col("start").alias("end"))).where("start != end")
    near = arrange(both, "start").groupBy("start", "end").agg(F.count(F.lit(1)).alias("weight")).persist(StorageLevel.DISK_ONLY)
    dealt = F.pmod("end", F.lit(parts))
    first = near.groupBy(F.col("start").alias("id")).agg(*[F.sum(F.when(dealt == part, F.col("weight")).otherwise(0)).alias(name) for part, name in enumerate(names)])
    tally = ids.select("id", (F.col("id") % parts).cast("int").alias("part")).join(first, "id", "left").fillna(0, names)
    best = tally = freeze(tally, "parts")
    total = tally.agg(F.sum(sum(F.col(name) for name in names))).first()[0] or 0
    before, turn = None, 0
    while total:
        standing = _standing(tally, parts)
        inside = standing.agg(F.sum("inside")).first()[0] / total
        log.info("After %d turns %.1f%% of all links are inside a part", turn, 100 * inside)
        if before is None or inside > before:
            best = tally
        if before is not None and inside < before + least_gain:
            break
        before, turn = inside, turn + 1
        moved = freeze(_exchange(standing, turn), "moved")
        told = near.join(moved.withColumnRenamed("id", "start").hint("shuffle_hash"), "start")
        change = [F.sum(F.when(F.col("now") == part, F.col("weight")).when(F.col("part") == part, -F.col("weight")).otherwise(0)).alias(f"more_{name}") for part, name in enumerate(names)]
        changes = told.groupBy(F.col("end").alias("id")).agg(*change)
        counted = [(F.col(name) + F.coalesce(f"more_{name}", F.lit(0))).alias(name) for name in names]
        tally = tally.join(moved.select("id", "now"), "id", "left").join(changes, "id", "left").select("id", F.coalesce("now", "part").alias("part"), *counted)
        tally = freeze(tally, "parts")
    near.unpersist()
    return best.select("id", "part")


def divide_graph(graph: PropertyGraph, out_dir: str, *, loaders: int) -> DataFrame:
    """``id, label, dbpedia, loader``: every node with the loader that takes it, from 0; few relationships run between loaders.

    A loader's nodes and the relationships among them are written to ``<out_dir>/inner/loader=<n>/table=<name>``. Those between two
    loaders go to ``<out_dir>/between/loader=<n>/table=<name>``, under the loader of their start, to be loaded once all nodes are there.
    """
    edges = freeze(graph.edges().select("start", "end", "type"), "edges")
    nodes = _all_nodes(graph)
    parts = divide_nodes(nodes, edges, loaders)
    placed = freeze(nodes.join(parts.withColumnRenamed("part", "loader"), "id"), "loader-nodes")
    starts = parts.select(F.col("id").alias("start"), F.col("part").alias("loader"))
    ends = parts.select(F.col("id").alias("end"), F.col("part").alias("end_loader"))
    rels = freeze(edges.join(starts, "start").join(ends, "end"), "loader-edges")
    each = graph.pages.pages.frame.sparkSession.range(loaders).select(F.col("id").cast("int").alias("loader"))
    write_tables_apart(_tables(placed, rels.where("loader = end_loader")), each, f"{out_dir}/inner")
    between = _tables(placed, rels.where("loader != end_loader"))
    write_tables_apart({name: table for name, table in between.items() if name.endswith("rels")}, each, f"{out_dir}/between")
    return placed.select("id", "label", "dbpedia", "loader")

"""The property graph and the import jobs that build and write it.

``build_graph`` turns six dumps into three numbered node tables and three
relationship tables, as DataFrames. The import jobs write them as
tab-separated directories in the order the blocks depend on each other:
pages first (their dictionary resolves every edge), then categories (their
last id sets the class offset), then classes.

The numbered node tables are the only materialised intermediates (Parquet
tables in the session's shared checkpoint folder); every other step is
planned and optimised by Spark as one job per output.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfloom import vocab
from rdfloom.operators.ids import NodeBlock
from rdfloom.plans import edges as E
from rdfloom.plans.nodes import category_nodes, ontology_nodes, page_nodes
from rdfloom.sinks.graph_tsv import put_in_place, write_graph_tsv
from rdfloom.sources.dumps import Dumps
from rdfloom.sources.graph_tsv import REL_SCHEMA, read_graph_tsv


@dataclass(frozen=True)
class PageImport:
    pages: NodeBlock
    links: DataFrame  # EDGE_COLUMNS


@dataclass(frozen=True)
class CategoryImport:
    categories: NodeBlock
    memberships: DataFrame  # EDGE_COLUMNS
    hierarchy: DataFrame  # EDGE_COLUMNS

    @property
    def edges(self) -> DataFrame:
        """Bag union of membership and hierarchy edges."""
        return self.memberships.unionByName(self.hierarchy)

    @property
    def next_id(self) -> int:
        return self.categories.next_id


@dataclass(frozen=True)
class OntologyImport:
    classes: NodeBlock
    types: DataFrame  # EDGE_COLUMNS


@dataclass(frozen=True)
class PropertyGraph:
    pages: PageImport
    categories: CategoryImport
    ontology: OntologyImport

    def tables(self) -> dict[str, DataFrame]:
        """The six graph tables with their written columns."""
        return {
            "page_nodes": self.pages.pages.frame.select(*vocab.PAGE_NODE_COLUMNS),
            "page_rels": E.rels(self.pages.links),
            "category_nodes": self.categories.categories.frame.select(*vocab.BLOCK_NODE_COLUMNS),
            "category_rels": E.rels(self.categories.edges),
            "ontology_nodes": self.ontology.classes.frame.select(*vocab.BLOCK_NODE_COLUMNS),
            "ontology_rels": E.rels(self.ontology.types),
        }

    def edges(self) -> DataFrame:
        """Every relationship with the label and IRI of both ends."""
        return (
            self.pages.links.unionByName(self.categories.edges).unionByName(self.ontology.types)
        )

    def node_dictionary(self) -> DataFrame:
        """``label, dbpedia, id`` of every node of the three labels."""
        cols = ("label", "dbpedia", "id")
        return (
            self.pages.pages.frame.select(*cols)
            .unionByName(self.categories.categories.frame.select(*cols))
            .unionByName(self.ontology.classes.frame.select(*cols))
        )


def written_edges(graph: PropertyGraph, out_dir: str) -> DataFrame:
    """Every relationship that an import wrote to ``out_dir``, with the label and IRI of both ends.

    They are read back and joined to the numbered nodes, so the dumps are not parsed and resolved a second time.
    """
    nodes = graph.node_dictionary()
    start = nodes.select(F.col("id").alias("start"), F.col("label").alias("start_label"), F.col("dbpedia").alias("start_dbpedia"))
    end = nodes.select(F.col("id").alias("end"), F.col("label").alias("end_label"), F.col("dbpedia").alias("end_dbpedia"))
    folders = {name: header for name, (_, _, header) in vocab.GRAPH_TABLES.items() if name.endswith("_rels")}
    written = [read_graph_tsv(nodes.sparkSession, table_dir(out_dir, name), header, REL_SCHEMA) for name, header in folders.items()]
    return reduce(DataFrame.unionByName, written).join(start, "start").join(end, "end").select(*E.EDGE_COLUMNS)


def build_pages(dumps: Dumps) -> PageImport:
    pages = page_nodes(dumps[vocab.WIKIPEDIA_LINKS], dumps[vocab.LABELS])
    links = E.encode(E.link_candidates(dumps[vocab.PAGE_LINKS]), pages, pages)
    return PageImport(pages, links)


def build_categories(dumps: Dumps, pages: NodeBlock) -> CategoryImport:
    articles = dumps[vocab.ARTICLE_CATEGORIES]
    categories = category_nodes(articles, offset=pages.next_id)
    memberships = E.encode(E.membership_candidates(articles), categories, pages)
    hierarchy = E.encode(E.hierarchy_candidates(dumps[vocab.SKOS_CATEGORIES]), categories, categories)
    return CategoryImport(categories, memberships, hierarchy)


def build_ontology(dumps: Dumps, pages: NodeBlock, offset: int) -> OntologyImport:
    types = dumps[vocab.INSTANCE_TYPES]
    classes = ontology_nodes(types, offset=offset)
    return OntologyImport(classes, E.encode(E.type_candidates(types), classes, pages))


def build_graph(dumps: Dumps) -> PropertyGraph:
    """All six tables of the graph, as DataFrames, with one shared id space."""
    pages = build_pages(dumps)
    categories = build_categories(dumps, pages.pages)
    ontology = build_ontology(dumps, pages.pages, categories.next_id)
    return PropertyGraph(pages, categories, ontology)


def write_table(table: str, df: DataFrame, out_dir: str) -> None:
    """Write one graph table to its directory under ``out_dir``."""
    folder, _, header = vocab.GRAPH_TABLES[table]
    columns = vocab.PAGE_NODE_COLUMNS if table == "page_nodes" else (
        vocab.BLOCK_NODE_COLUMNS if table.endswith("_nodes") else vocab.REL_COLUMNS
    )
    write_graph_tsv(df, f"{out_dir.rstrip('/')}/{folder}", header, columns)


def table_dir(out_dir: str, table: str) -> str:
    """The directory a graph table is written to under ``out_dir``."""
    return f"{out_dir.rstrip('/')}/{vocab.GRAPH_TABLES[table][0]}"


def import_pages(dumps: Dumps, out_dir: str) -> PageImport:
    """Build and write page nodes and HAS_LINK relationships; the page block is kept for later blocks.

    The returned edges are not cached: they are resolved again when a caller reads them.
    """
    result = build_pages(dumps)
    write_table("page_nodes", result.pages.frame.select(*vocab.PAGE_NODE_COLUMNS), out_dir)
    write_table("page_rels", E.rels(result.links), out_dir)
    return result


def import_categories(dumps: Dumps, pages: NodeBlock, out_dir: str) -> CategoryImport:
    """Build and write category nodes and HAS_CATEGORY relationships; ``next_id`` passes the offset on."""
    result = build_categories(dumps, pages)
    write_table("category_nodes", result.categories.frame.select(*vocab.BLOCK_NODE_COLUMNS), out_dir)
    write_table("category_rels", E.rels(result.edges), out_dir)
    return result


def import_ontology(dumps: Dumps, pages: NodeBlock, offset: int, out_dir: str) -> OntologyImport:
    """Build and write class nodes and HAS_ONTOLOGY relationships, ids from ``offset``."""
    result = build_ontology(dumps, pages, offset)
    write_table("ontology_nodes", result.classes.frame.select(*vocab.BLOCK_NODE_COLUMNS), out_dir)
    write_table("ontology_rels", E.rels(result.types), out_dir)
    return result


def import_graph(dumps: Dumps, out_dir: str) -> PropertyGraph:
    """The whole import: six dumps in, six tab-separated table directories under ``out_dir``.

    The tables are written to a hidden folder of this run first and put in place by renames at the end, so
    a run that stops before that leaves an earlier graph whole. The earlier tables are kept in a hidden folder.
    """
    out_dir = out_dir.rstrip("/")
    staged = f"{out_dir}/.import-{uuid.uuid4().hex}"
    pages = import_pages(dumps, staged)
    categories = import_categories(dumps, pages.pages, staged)
    ontology = import_ontology(dumps, pages.pages, categories.next_id, staged)
    put_in_place(pages.links.sparkSession, staged, out_dir, [folder for folder, _, _ in vocab.GRAPH_TABLES.values()])
    return PropertyGraph(pages, categories, ontology)

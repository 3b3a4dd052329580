"""Runnable jobs: each takes a session and the folder holding the six dumps
and returns one DataFrame.

The dumps are found in the folder by table name, as Parquet tables with a
``value`` column or as ``.nt`` / ``.nt.bz2`` text. Jobs that write files put
them in a fresh folder inside the session's shared checkpoint folder and
return what they read back from it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom import vocab
from rdfloom.functions.titles import category_title, class_title
from rdfloom.operators import extract as X
from rdfloom.operators import group as G
from rdfloom.operators import triples as T
from rdfloom.operators import ids as I
from rdfloom.plans import analysis as A
from rdfloom.plans import communities as C
from rdfloom.plans import division as D
from rdfloom.plans import edges as E
from rdfloom.plans import graph as P
from rdfloom.plans import hierarchy as H
from rdfloom.plans import nodes as N
from rdfloom.plans import reports as R
from rdfloom.plans.thesaurus import Relation, import_thesaurus as build_thesaurus
from rdfloom.session import scratch_dir
from rdfloom.sinks.graph_tsv import format_rows as render_rows
from rdfloom.sinks.graph_tsv import merge_to_file, write_graph_tsv as write_tsv
from rdfloom.sources.dumps import Dumps, load_dumps, locate_dump
from rdfloom.sources.dumps import scan_dump_lines as scan_lines
from rdfloom.sources.graph_tsv import PAGE_NODE_SCHEMA, read_graph_tsv as read_tsv
from rdfloom.streaming import category_sizes as Z
from rdfloom.streaming import links as S

log = logging.getLogger(__name__)


def _dumps(spark: SparkSession, folder: str, *names: str) -> Dumps:
    return load_dumps(spark, folder, names or vocab.DUMPS)


def _parsed(dumps: Dumps) -> DataFrame:
    return T.parse_triples(dumps.tagged())


# Sources and parsing


def scan_dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the six dumps, unchanged: ``dump, value``."""
    return scan_lines(_dumps(spark, folder))


def parse_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsable line of the six dumps as a typed triple, tagged with its dump."""
    return _parsed(_dumps(spark, folder))


def filter_predicate(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed triples whose predicate is one of the six the import uses."""
    dumps = _dumps(spark, folder)
    lines = dumps.tagged().where(T.mentions_predicate(F.col("value"), vocab.IMPORT_PREDICATES))
    return T.filter_predicate(T.parse_triples(lines))


def exclude_namespaces(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the URL, label and link dumps left after the namespace exclusions."""
    dumps = _dumps(spark, folder, vocab.WIKIPEDIA_LINKS, vocab.LABELS, vocab.PAGE_LINKS)
    return T.exclude_namespaces(dumps.tagged())


def unparsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of the lines that do not parse, with a coarse reason."""
    return T.unparsed_lines(_dumps(spark, folder).tagged())


# Pair extraction


def wiki_links(spark: SparkSession, folder: str) -> DataFrame:
    return X.wiki_links(_dumps(spark, folder, vocab.WIKIPEDIA_LINKS)[vocab.WIKIPEDIA_LINKS])


def page_labels(spark: SparkSession, folder: str) -> DataFrame:
    return X.page_labels(_dumps(spark, folder, vocab.LABELS)[vocab.LABELS])


def decode_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Every label literal, with no namespace exclusion, and its decoded title."""
    return X.label_literals(_dumps(spark, folder, vocab.LABELS)[vocab.LABELS])


def undecodable_titles(spark: SparkSession, folder: str) -> DataFrame:
    return X.undecodable_titles(_dumps(spark, folder, vocab.LABELS)[vocab.LABELS])


def page_links(spark: SparkSession, folder: str) -> DataFrame:
    return X.page_links(_dumps(spark, folder, vocab.PAGE_LINKS)[vocab.PAGE_LINKS])


def category_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """``dump, category, member`` from both category dumps."""
    dumps = _dumps(spark, folder, vocab.ARTICLE_CATEGORIES, vocab.SKOS_CATEGORIES)
    return X.category_pairs(dumps.tagged())


def type_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return X.type_pairs(_dumps(spark, folder, vocab.INSTANCE_TYPES)[vocab.INSTANCE_TYPES])


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    dumps = _dumps(spark, folder, vocab.WIKIPEDIA_LINKS, vocab.LABELS)
    return N.page_attributes(dumps[vocab.WIKIPEDIA_LINKS], dumps[vocab.LABELS])


def category_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Title of every category IRI named as subject or IRI object in the category dumps."""
    dumps = _dumps(spark, folder, vocab.ARTICLE_CATEGORIES, vocab.SKOS_CATEGORIES)
    triples = T.parse_triples(dumps.tagged().where(F.col("value").contains(vocab.CATEGORY_MARKER)))
    iris = triples.select(F.col("subject").alias("dbpedia")).unionByName(
        triples.where(~F.col("is_literal")).select(F.col("object").alias("dbpedia"))
    )
    named = iris.where(F.col("dbpedia").contains(vocab.CATEGORY_MARKER)).distinct()
    return named.select("dbpedia", category_title(F.col("dbpedia")).alias("title"))


def class_titles(spark: SparkSession, folder: str) -> DataFrame:
    dumps = _dumps(spark, folder, vocab.INSTANCE_TYPES)
    classes = N.class_keys(dumps[vocab.INSTANCE_TYPES])
    return classes.select("dbpedia", class_title(F.col("dbpedia")).alias("title"))


# Grouping


def merge_page_attributes(spark: SparkSession, folder: str) -> DataFrame:
    dumps = _dumps(spark, folder, vocab.WIKIPEDIA_LINKS, vocab.LABELS)
    return G.merge_page_attributes(N.page_attributes(dumps[vocab.WIKIPEDIA_LINKS], dumps[vocab.LABELS]))


def page_attribute_lists(spark: SparkSession, folder: str) -> DataFrame:
    dumps = _dumps(spark, folder, vocab.WIKIPEDIA_LINKS, vocab.LABELS)
    return G.page_attribute_lists(N.page_attributes(dumps[vocab.WIKIPEDIA_LINKS], dumps[vocab.LABELS]))


def _article_pairs(spark: SparkSession, folder: str) -> DataFrame:
    dumps = _dumps(spark, folder, vocab.ARTICLE_CATEGORIES)
    return X.category_pairs(dumps[vocab.ARTICLE_CATEGORIES])


def group_members(spark: SparkSession, folder: str) -> DataFrame:
    return G.group_members(_article_pairs(spark, folder), "category", "member", "members", "n_members")


def category_member_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's members in byte order, in lists of at most 100,000 members.

    The bounded form of ``group_members``: a category holding a large share of
    all article lines is listed over several rows instead of one huge row.
    """
    return G.member_chunks(_article_pairs(spark, folder), "category", "member", "members")


def flatten_members(spark: SparkSession, folder: str) -> DataFrame:
    """Category members, one row each, from their chunked lists."""
    return G.flatten_members(category_member_chunks(spark, folder), "category", "members", "member")


def class_instance_lists(spark: SparkSession, folder: str) -> DataFrame:
    pairs = X.type_pairs(_dumps(spark, folder, vocab.INSTANCE_TYPES)[vocab.INSTANCE_TYPES])
    return G.group_members(pairs, "class", "instance", "instances", "n_instances")


def class_instance_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Each class's instances in byte order, in lists of at most 100,000 instances.

    The bounded form of ``class_instance_lists``: a class most resources are
    typed with is listed over several rows instead of one huge row.
    """
    pairs = X.type_pairs(_dumps(spark, folder, vocab.INSTANCE_TYPES)[vocab.INSTANCE_TYPES])
    return G.member_chunks(pairs, "class", "instance", "instances")


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    dumps = _dumps(spark, folder, vocab.ARTICLE_CATEGORIES, vocab.INSTANCE_TYPES)
    return G.distinct_keys(
        X.category_pairs(dumps[vocab.ARTICLE_CATEGORIES]), X.type_pairs(dumps[vocab.INSTANCE_TYPES])
    )


# Ids


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense ids, in byte order, of the distinct subject IRIs of all triples."""
    subjects = _parsed(_dumps(spark, folder)).select(F.col("subject").alias("iri")).distinct()
    return I.assign_ids(subjects, "iri").frame.select("iri", "id")


_BLOCK_DUMPS = (vocab.WIKIPEDIA_LINKS, vocab.LABELS, vocab.ARTICLE_CATEGORIES, vocab.INSTANCE_TYPES)


def _blocks(spark: SparkSession, folder: str, names: tuple[str, ...] = _BLOCK_DUMPS):
    """The dumps and the three numbered node blocks built from them."""
    dumps = _dumps(spark, folder, *names)
    pages = N.page_nodes(dumps[vocab.WIKIPEDIA_LINKS], dumps[vocab.LABELS])
    categories = N.category_nodes(dumps[vocab.ARTICLE_CATEGORIES], offset=pages.next_id)
    classes = N.ontology_nodes(dumps[vocab.INSTANCE_TYPES], offset=categories.next_id)
    return dumps, pages, categories, classes


def _node_dictionary(pages, categories, classes) -> DataFrame:
    cols = ("label", "dbpedia", "id")
    return (
        pages.frame.select(*cols)
        .unionByName(categories.frame.select(*cols))
        .unionByName(classes.frame.select(*cols))
    )


def offset_ids(spark: SparkSession, folder: str) -> DataFrame:
    _, _, categories, classes = _blocks(spark, folder)
    return N.offset_ids(categories, classes)


def node_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    dumps = _dumps(spark, folder, vocab.WIKIPEDIA_LINKS, vocab.LABELS)
    return N.page_nodes(dumps[vocab.WIKIPEDIA_LINKS], dumps[vocab.LABELS]).dictionary()


def max_node_id(spark: SparkSession, folder: str) -> DataFrame:
    return R.max_node_id(_node_dictionary(*_blocks(spark, folder)[1:]))


def id_block_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return R.id_block_ranges(_node_dictionary(*_blocks(spark, folder)[1:]))


def graph_node_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return _node_dictionary(*_blocks(spark, folder)[1:])


# Node and relationship tables


def page_nodes(spark: SparkSession, folder: str) -> DataFrame:
    dumps = _dumps(spark, folder, vocab.WIKIPEDIA_LINKS, vocab.LABELS)
    return N.page_nodes(dumps[vocab.WIKIPEDIA_LINKS], dumps[vocab.LABELS]).frame


def category_nodes(spark: SparkSession, folder: str) -> DataFrame:
    dumps = _dumps(spark, folder, vocab.WIKIPEDIA_LINKS, vocab.LABELS, vocab.ARTICLE_CATEGORIES)
    pages = N.page_nodes(dumps[vocab.WIKIPEDIA_LINKS], dumps[vocab.LABELS])
    return N.category_nodes(dumps[vocab.ARTICLE_CATEGORIES], offset=pages.next_id).frame


def ontology_nodes(spark: SparkSession, folder: str) -> DataFrame:
    dumps = _dumps(spark, folder, *_BLOCK_DUMPS)
    pages = N.page_nodes(dumps[vocab.WIKIPEDIA_LINKS], dumps[vocab.LABELS])
    return N.ontology_nodes(dumps[vocab.INSTANCE_TYPES], offset=pages.next_id + N.category_keys(dumps[vocab.ARTICLE_CATEGORIES]).count()).frame


def _pages(spark: SparkSession, folder: str) -> P.PageImport:
    return P.build_pages(_dumps(spark, folder, vocab.WIKIPEDIA_LINKS, vocab.LABELS, vocab.PAGE_LINKS))


def _categories(spark: SparkSession, folder: str) -> P.CategoryImport:
    dumps = _dumps(spark, folder, vocab.WIKIPEDIA_LINKS, vocab.LABELS, vocab.ARTICLE_CATEGORIES, vocab.SKOS_CATEGORIES)
    pages = N.page_nodes(dumps[vocab.WIKIPEDIA_LINKS], dumps[vocab.LABELS])
    return P.build_categories(dumps, pages)


def _ontology(spark: SparkSession, folder: str) -> tuple[P.OntologyImport, object]:
    dumps = _dumps(spark, folder, *_BLOCK_DUMPS)
    pages = N.page_nodes(dumps[vocab.WIKIPEDIA_LINKS], dumps[vocab.LABELS])
    # Only the number of categories matters here, so their table is not built.
    offset = pages.next_id + N.category_keys(dumps[vocab.ARTICLE_CATEGORIES]).count()
    return P.build_ontology(dumps, pages, offset), pages


def page_rels(spark: SparkSession, folder: str) -> DataFrame:
    return E.rels(_pages(spark, folder).links)


def encode_page_links(spark: SparkSession, folder: str) -> DataFrame:
    return _pages(spark, folder).links.select("start", "end")


def category_rels(spark: SparkSession, folder: str) -> DataFrame:
    return E.rels(_categories(spark, folder).edges)


def encode_category_members(spark: SparkSession, folder: str) -> DataFrame:
    return _categories(spark, folder).memberships.select("start", "end")


def encode_category_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    return _categories(spark, folder).hierarchy.select("start", "end")


def union_edges(spark: SparkSession, folder: str) -> DataFrame:
    result = _categories(spark, folder)
    return result.memberships.select("start", "end", F.lit("membership").alias("kind")).unionByName(
        result.hierarchy.select("start", "end", F.lit("hierarchy").alias("kind"))
    )


def ontology_rels(spark: SparkSession, folder: str) -> DataFrame:
    return E.rels(_ontology(spark, folder)[0].types)


def encode_page_types(spark: SparkSession, folder: str) -> DataFrame:
    return _ontology(spark, folder)[0].types.select("start", "end")


def _candidate_flags(spark: SparkSession, folder: str) -> DataFrame:
    dumps = _dumps(spark, folder)
    pages = N.page_nodes(dumps[vocab.WIKIPEDIA_LINKS], dumps[vocab.LABELS])
    return E.candidate_flags(dumps, pages, N.category_nodes(dumps[vocab.ARTICLE_CATEGORIES], offset=pages.next_id))


def drop_dangling_edges(spark: SparkSession, folder: str) -> DataFrame:
    return E.kept_candidates(_candidate_flags(spark, folder))


def dangling_edge_report(spark: SparkSession, folder: str) -> DataFrame:
    return E.dangling_candidates(_candidate_flags(spark, folder))


def graph_edge_list(spark: SparkSession, folder: str) -> DataFrame:
    graph = P.build_graph(_dumps(spark, folder))
    return E.rels(graph.edges())


# Readable reports


def page_link_titles(spark: SparkSession, folder: str) -> DataFrame:
    dumps = _dumps(spark, folder, vocab.WIKIPEDIA_LINKS, vocab.LABELS, vocab.PAGE_LINKS)
    pages = N.page_nodes(dumps[vocab.WIKIPEDIA_LINKS], dumps[vocab.LABELS])
    kind = E.link_candidates(dumps[vocab.PAGE_LINKS])
    return R.titled_edges(kind, pages, pages, ("start", "end", "source", "source_title", "target", "target_title"))


def category_membership_titles(spark: SparkSession, folder: str) -> DataFrame:
    dumps = _dumps(spark, folder, vocab.WIKIPEDIA_LINKS, vocab.LABELS, vocab.ARTICLE_CATEGORIES)
    pages = N.page_nodes(dumps[vocab.WIKIPEDIA_LINKS], dumps[vocab.LABELS])
    categories = N.category_nodes(dumps[vocab.ARTICLE_CATEGORIES], offset=pages.next_id)
    kind = E.membership_candidates(dumps[vocab.ARTICLE_CATEGORIES])
    return R.titled_edges(
        kind, categories, pages, ("category_id", "page_id", "category", "category_title", "page", "page_title")
    )


def ontology_membership_titles(spark: SparkSession, folder: str) -> DataFrame:
    dumps, pages, _, classes = _blocks(spark, folder)
    kind = E.type_candidates(dumps[vocab.INSTANCE_TYPES])
    return R.titled_edges(
        kind, classes, pages, ("class_id", "page_id", "class", "class_title", "page", "page_title")
    )


def hot_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 link targets with the most incoming link lines, with their share of all links."""
    dumps = _dumps(spark, folder, vocab.WIKIPEDIA_LINKS, vocab.LABELS, vocab.PAGE_LINKS)
    pages = N.page_nodes(dumps[vocab.WIKIPEDIA_LINKS], dumps[vocab.LABELS])
    return R.hot_link_targets(X.page_links(dumps[vocab.PAGE_LINKS]), pages, top=100)


def import_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the six graph tables, unparsed lines per dump and dropped candidate edges.

    ``item`` names what is counted: a table (``page_nodes``), ``unparsed:<dump>``
    or ``dangling:<type>:<missing end>``.
    """
    dumps = _dumps(spark, folder)
    graph = P.build_graph(dumps)
    bad = T.unparsed_lines(dumps.tagged()).select(F.concat(F.lit("unparsed:"), "dump").alias("item"))
    bad = bad.groupBy("item").agg(F.count(F.lit(1)).alias("rows"))
    flags = E.candidate_flags(dumps, graph.pages.pages, graph.categories.categories)
    nodes = {name: table for name, table in graph.tables().items() if name.endswith("_nodes")}
    return R.table_counts(nodes).unionByName(bad).unionByName(R.edge_counts(flags))


def format_rows(spark: SparkSession, folder: str) -> DataFrame:
    return render_rows(page_nodes(spark, folder), vocab.PAGE_NODE_COLUMNS)


# Import jobs writing files


def import_pages(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_dir(spark, "graph")
    result = P.import_pages(_dumps(spark, folder, vocab.WIKIPEDIA_LINKS, vocab.LABELS, vocab.PAGE_LINKS), out)
    return result.links.select("start", "end", "type", "start_dbpedia", "end_dbpedia")


def import_categories(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_dir(spark, "graph")
    dumps = _dumps(spark, folder, vocab.WIKIPEDIA_LINKS, vocab.LABELS, vocab.ARTICLE_CATEGORIES, vocab.SKOS_CATEGORIES)
    pages = N.page_nodes(dumps[vocab.WIKIPEDIA_LINKS], dumps[vocab.LABELS])
    result = P.import_categories(dumps, pages, out)
    return result.edges.select("start", "end", "type", "start_dbpedia", "end_dbpedia")


def import_ontology(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_dir(spark, "graph")
    dumps = _dumps(spark, folder, vocab.WIKIPEDIA_LINKS, vocab.LABELS, vocab.ARTICLE_CATEGORIES, vocab.INSTANCE_TYPES)
    pages = N.page_nodes(dumps[vocab.WIKIPEDIA_LINKS], dumps[vocab.LABELS])
    categories = N.category_nodes(dumps[vocab.ARTICLE_CATEGORIES], offset=pages.next_id)
    result = P.import_ontology(dumps, pages, categories.next_id, out)
    return result.types.select("start", "end", "type", "start_dbpedia", "end_dbpedia")


def import_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The whole import, written to a fresh folder; returns every edge with both end nodes."""
    out = scratch_dir(spark, "graph")
    graph = P.import_graph(_dumps(spark, folder), out)
    return P.written_edges(graph, out).select(*E.EDGE_COLUMNS)


def write_graph_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Page nodes written as a TSV directory, read back as lines."""
    out = scratch_dir(spark, "pagenodes")
    write_tsv(page_nodes(spark, folder), out, vocab.PAGE_NODES_HEADER, vocab.PAGE_NODE_COLUMNS)
    return spark.read.text(out).select(F.col("value").alias("line"))


def read_graph_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Page nodes written as TSV and read back into typed columns."""
    out = scratch_dir(spark, "pagenodes")
    write_tsv(page_nodes(spark, folder), out, vocab.PAGE_NODES_HEADER, vocab.PAGE_NODE_COLUMNS)
    return read_tsv(spark, out, vocab.PAGE_NODES_HEADER, PAGE_NODE_SCHEMA)


def export_merged_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """The whole import, then each table merged into one header-first file; returns the files' lines."""
    graph_dir = scratch_dir(spark, "graph")
    P.import_graph(_dumps(spark, folder), graph_dir)
    export_dir = scratch_dir(spark, "export")
    return export_graph(spark, graph_dir, export_dir)


def export_graph(spark: SparkSession, graph_dir: str, export_dir: str) -> DataFrame:
    """Merge the six table directories under ``graph_dir`` into single files in ``export_dir``."""
    frames = []
    for table, (_, file_name, header) in vocab.GRAPH_TABLES.items():
        lines = spark.read.text(P.table_dir(graph_dir, table)).where(F.col("value") != F.lit(header))
        target = f"{export_dir.rstrip('/')}/{file_name}"
        merge_to_file(lines, header, target, export_dir)
        frames.append(
            spark.read.text(target).select(
                F.lit(file_name).alias("file"),
                F.col("value").alias("line"),
                (F.col("value") == F.lit(header)).alias("is_header"),
            )
        )
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# Analyses


def page_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's standing in the link graph."""
    result = _pages(spark, folder)
    return A.page_rank(result.pages, result.links)


def page_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """How deep every page sits in the densely linked core of the graph."""
    result = _pages(spark, folder)
    return A.core_numbers(result.pages, result.links)


def page_closeness(spark: SparkSession, folder: str) -> DataFrame:
    """How few clicks it takes to reach every page from all others."""
    result = _pages(spark, folder)
    return A.closeness(result.pages, result.links)


def page_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with the community it belongs to: pages that link among themselves far more than chance would have it."""
    result = _pages(spark, folder)
    return C.page_communities(result.pages, result.links)


def related_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The ten pages most closely related to each page, among those it links to."""
    result = _pages(spark, folder)
    return A.related_pages(result.pages, result.links)


def suggested_links(spark: SparkSession, folder: str) -> DataFrame:
    """Ten pages that each page doesn't link to yet but that its readers soon reach."""
    result = _pages(spark, folder)
    return A.suggested_links(result.pages, result.links)


def _topics(dumps: Dumps, pages: I.NodeBlock) -> DataFrame:
    steps = X.category_pairs(dumps[vocab.ARTICLE_CATEGORIES]).unionByName(X.category_pairs(dumps[vocab.SKOS_CATEGORIES]))
    return A.page_topics(pages, steps, vocab.TOPICS_ROOT)


def page_topics(spark: SparkSession, folder: str) -> DataFrame:
    """The main topics nearest to every page in the category hierarchy."""
    dumps = _dumps(spark, folder, vocab.WIKIPEDIA_LINKS, vocab.LABELS, vocab.ARTICLE_CATEGORIES, vocab.SKOS_CATEGORIES)
    return _topics(dumps, N.page_nodes(dumps[vocab.WIKIPEDIA_LINKS], dumps[vocab.LABELS]))


def split_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """One self-contained graph per main topic, each written to a folder of its own; returns all their relationships."""
    dumps = _dumps(spark, folder)
    graph = P.build_graph(dumps)
    return D.split_by_topic(graph, _topics(dumps, graph.pages.pages), scratch_dir(spark, "topics"))


def divide_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Every node with the one of eight loaders that takes it; the parts are written to a folder for each loader."""
    return D.divide_graph(P.build_graph(_dumps(spark, folder)), scratch_dir(spark, "loaders"), loaders=8)


def infer_page_classes(spark: SparkSession, folder: str) -> DataFrame:
    """A class for every page without a known one and for held-out pages; logs the share of right held-out ones."""
    dumps = _dumps(spark, folder, vocab.WIKIPEDIA_LINKS, vocab.LABELS, vocab.ARTICLE_CATEGORIES, vocab.INSTANCE_TYPES)
    pages = N.page_nodes(dumps[vocab.WIKIPEDIA_LINKS], dumps[vocab.LABELS])
    types = X.type_pairs(dumps[vocab.INSTANCE_TYPES])
    predicted, right = A.infer_page_classes(
        pages, X.category_pairs(dumps[vocab.ARTICLE_CATEGORIES]), types, namespace=vocab.ONTOLOGY_NAMESPACE
    )
    log.warning("Share of held-out pages whose class was inferred rightly: %s", "none held out" if right is None else f"{right:.3f}")
    return predicted


def export_search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON line per page for a search index, written to a fresh folder; returns the documents."""
    dumps = _dumps(
        spark, folder, vocab.WIKIPEDIA_LINKS, vocab.LABELS, vocab.PAGE_LINKS, vocab.ARTICLE_CATEGORIES, vocab.INSTANCE_TYPES
    )
    built = P.build_pages(dumps)
    documents = A.search_documents(
        built.pages,
        X.page_labels(dumps[vocab.LABELS]),
        built.links,
        X.category_pairs(dumps[vocab.ARTICLE_CATEGORIES]),
        X.type_pairs(dumps[vocab.INSTANCE_TYPES]),
    )
    out = scratch_dir(spark, "search-documents")
    documents.write.option("ignoreNullFields", "false").json(out)
    return spark.read.schema(documents.schema).json(out)


def import_thesaurus(spark: SparkSession, folder: str) -> DataFrame:
    """The whole category thesaurus as a graph of its own, written to a fresh folder; returns its relationships."""
    relations = {vocab.BROADER: Relation(vocab.HAS_CATEGORY, inverse=True), vocab.RELATED: Relation(vocab.HAS_RELATED)}
    lines = _dumps(spark, folder, vocab.SKOS_CATEGORIES)[vocab.SKOS_CATEGORIES]
    return build_thesaurus(lines, scratch_dir(spark, "thesaurus"), title_predicate=vocab.PREFERRED_LABEL, relations=relations)


def category_loops(spark: SparkSession, folder: str) -> DataFrame:
    """The categories caught in loops of the hierarchy, where a walk through the graph would never end."""
    result = _categories(spark, folder)
    return H.category_loops(result.categories.frame, result.hierarchy)


def category_ancestry(spark: SparkSession, folder: str) -> DataFrame:
    """Every membership with the narrower category that implies it; saves an index of what lies under what."""
    dumps = _dumps(spark, folder, vocab.WIKIPEDIA_LINKS, vocab.LABELS, vocab.ARTICLE_CATEGORIES, vocab.SKOS_CATEGORIES)
    steps = X.category_pairs(dumps[vocab.ARTICLE_CATEGORIES]).unionByName(X.category_pairs(dumps[vocab.SKOS_CATEGORIES]))
    index = scratch_dir(spark, "ancestry")
    H.build_ancestry(steps, index)
    memberships = P.build_categories(dumps, N.page_nodes(dumps[vocab.WIKIPEDIA_LINKS], dumps[vocab.LABELS])).memberships
    pairs = memberships.select(F.col("end_dbpedia").alias("dbpedia"), F.col("start_dbpedia").alias("category"))
    return H.implied_memberships(spark, index, pairs)


# Streams


def stream_parse_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the link dump as a stream into a Parquet sink; returns the committed triples."""
    run = scratch_dir(spark, "stream-triples")
    lines = S.read_line_stream(spark, locate_dump(spark, folder, vocab.PAGE_LINKS))
    query = S.start_triple_stream(lines, f"{run}/out", f"{run}/checkpoint")
    S.run_until_caught_up(query)
    return S.read_stream_output(spark, f"{run}/out", S.TRIPLE_SCHEMA)


def stream_page_rels(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the link dump as a stream against fixed page nodes; returns the committed relationships."""
    run = scratch_dir(spark, "stream-rels")
    dumps = _dumps(spark, folder, vocab.WIKIPEDIA_LINKS, vocab.LABELS)
    pages = N.page_nodes(dumps[vocab.WIKIPEDIA_LINKS], dumps[vocab.LABELS])
    lines = S.read_line_stream(spark, locate_dump(spark, folder, vocab.PAGE_LINKS))
    query = S.start_page_rels_stream(lines, pages, f"{run}/out", f"{run}/checkpoint")
    S.run_until_caught_up(query)
    return S.read_stream_output(spark, f"{run}/out", S.REL_SCHEMA)


def stream_category_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each category's pages while the article lines stream in; returns the sizes once all are read."""
    run = scratch_dir(spark, "stream-sizes")
    dumps = _dumps(spark, folder, vocab.WIKIPEDIA_LINKS, vocab.LABELS)
    pages = Z.keep_pages(spark, f"{run}/dictionary", lambda: N.page_nodes(dumps[vocab.WIKIPEDIA_LINKS], dumps[vocab.LABELS]))
    lines = S.read_line_stream(spark, locate_dump(spark, folder, vocab.ARTICLE_CATEGORIES))
    S.run_until_caught_up(Z.start_category_sizes_stream(lines, pages, f"{run}/out", f"{run}/checkpoint"))
    return Z.read_category_sizes(spark, f"{run}/out")

"""File round trips: dumps read plain or bz2, TSV directories with one header, merged exports."""

from __future__ import annotations

import bz2
import glob
import os

import pytest
from conftest import GOLDEN_DUMPS, write_dumps

from rdfloom import vocab
from rdfloom.jobs import export_graph
from rdfloom.plans import graph
from rdfloom.plans.graph import build_graph, import_graph
from rdfloom.sinks.graph_tsv import write_graph_tsv
from rdfloom.sources.dumps import load_dumps, scan_dump_lines
from rdfloom.sources.graph_tsv import PAGE_NODE_SCHEMA, read_graph_tsv


def _parts(folder):
    return sorted(glob.glob(os.path.join(folder, "part-*")))


def _lines(path):
    with open(path, encoding="utf-8") as f:
        return f.read().split("\n")[:-1]


def test_bz2_and_plain_dumps_read_the_same(spark, scratch):
    plain = write_dumps(os.path.join(scratch, "plain"), GOLDEN_DUMPS)
    packed = write_dumps(os.path.join(scratch, "packed"), GOLDEN_DUMPS, suffix=".nt.bz2")
    a = sorted(tuple(r) for r in scan_dump_lines(load_dumps(spark, plain)).collect())
    b = sorted(tuple(r) for r in scan_dump_lines(load_dumps(spark, packed)).collect())
    assert a == b
    assert len(a) == sum(len(v) for v in GOLDEN_DUMPS.values())


def test_dumps_may_have_other_names(spark, scratch):
    named = {name: name.replace("_en", "_de") for name in vocab.DUMPS}
    folder = write_dumps(os.path.join(scratch, "german"), {named[name]: lines for name, lines in GOLDEN_DUMPS.items()})
    usual = write_dumps(os.path.join(scratch, "usual"), GOLDEN_DUMPS)
    got, want = (build_graph(dumps).edges().collect() for dumps in (load_dumps(spark, folder, named), load_dumps(spark, usual)))
    assert sorted(got) == sorted(want) and got


def test_tsv_directory_has_one_header_first_and_rerun_replaces(spark, scratch):
    rows = [(f"http://x/{i}", i, "Page", None if i % 3 else f"u\t{i}", f"t\r\n{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "dbpedia string, id bigint, label string, wikipedia string, title string")
    out = os.path.join(scratch, "pagenodes")
    write_graph_tsv(df.repartition(7), out, vocab.PAGE_NODES_HEADER, vocab.PAGE_NODE_COLUMNS)
    write_graph_tsv(df.repartition(3), out, vocab.PAGE_NODES_HEADER, vocab.PAGE_NODE_COLUMNS)
    parts = _parts(out)
    # Part names carry the write job's id: only the second write's parts remain.
    assert len({os.path.basename(p).split("-", 2)[2] for p in parts}) == 1
    lines = [line for p in parts for line in _lines(p)]
    assert _lines(parts[0])[0] == vocab.PAGE_NODES_HEADER
    assert lines.count(vocab.PAGE_NODES_HEADER) == 1
    assert len(lines) == len(rows) + 1
    assert all(line.count("\t") == 4 for line in lines)
    back = {r["id"]: r for r in read_graph_tsv(spark, out, vocab.PAGE_NODES_HEADER, PAGE_NODE_SCHEMA).collect()}
    assert len(back) == len(rows)
    assert back[3]["wikipedia"] == "u 3" and back[3]["title"] == "t  3"
    assert back[1]["wikipedia"] is None


def test_empty_table_writes_header_only(spark, scratch):
    df = spark.createDataFrame([], "start bigint, end bigint, type string")
    out = os.path.join(scratch, "rels")
    write_graph_tsv(df, out, vocab.RELS_HEADER, vocab.REL_COLUMNS)
    lines = [line for p in _parts(out) for line in _lines(p)]
    assert lines == [vocab.RELS_HEADER]


def test_merged_export_has_six_header_first_files(spark, golden_dir, scratch):
    graph_dir = os.path.join(scratch, "graph")
    tables = build_graph(load_dumps(spark, golden_dir)).tables()
    import_graph(load_dumps(spark, golden_dir), graph_dir)
    export_dir = os.path.join(scratch, "export")
    for _ in range(2):
        returned = export_graph(spark, graph_dir, export_dir)
    names = sorted(n for n in os.listdir(export_dir) if not n.startswith("."))
    assert names == sorted(f for _, f, _ in vocab.GRAPH_TABLES.values())
    for table, (_, file_name, header) in vocab.GRAPH_TABLES.items():
        lines = _lines(os.path.join(export_dir, file_name))
        assert lines[0] == header
        assert header not in lines[1:]
        assert len(lines) == tables[table].count() + 1
    assert returned.where("is_header").count() == 6
    assert returned.count() == sum(t.count() for t in tables.values()) + 6


def test_a_stopped_import_leaves_the_earlier_graph_whole(spark, golden_dir, scratch, monkeypatch):
    def written():
        tables = [folder for folder, _, _ in vocab.GRAPH_TABLES.values()]
        return {t: [line for p in _parts(os.path.join(scratch, "graph", t)) for line in _lines(p)] for t in tables}

    def stop(*_):
        raise KeyboardInterrupt

    out = os.path.join(scratch, "graph")
    import_graph(load_dumps(spark, golden_dir), out)
    before = written()
    fewer = GOLDEN_DUMPS | {"labels_en": GOLDEN_DUMPS["labels_en"][:3]}
    newer = load_dumps(spark, write_dumps(os.path.join(scratch, "newer"), fewer))
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(graph, "import_categories", stop)
        import_graph(newer, out)
    assert written() == before
    import_graph(newer, out)
    after = written()
    assert len(after["pagenodes"]) < len(before["pagenodes"])
    import_graph(newer, os.path.join(scratch, "fresh"))
    fresh = [line for p in _parts(os.path.join(scratch, "fresh", "pagerels")) for line in _lines(p)]
    assert sorted(after["pagerels"]) == sorted(fresh)


@pytest.mark.parametrize("suffix", [".nt", ".nt.bz2"])
def test_text_dumps_are_found_by_address_and_keep_their_lines(spark, tmp_path, suffix):
    text = b'<http://a/s> <http://a/p> "y" .\r\n# end\n'
    (tmp_path / f"labels_en{suffix}").write_bytes(bz2.compress(text) if suffix.endswith("bz2") else text)
    dumps = load_dumps(spark, f"file://{tmp_path}", ["labels_en"])
    assert [r.value for r in dumps["labels_en"].collect()] == ['<http://a/s> <http://a/p> "y" .\r', "# end"]

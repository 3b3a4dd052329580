"""The command line runs the whole import and the merged export."""

from __future__ import annotations

import os

from rdfloom import vocab
from rdfloom.cli import main


def test_cli_import_and_export(spark, golden_dir, scratch):
    out = os.path.join(scratch, "graph")
    export = os.path.join(scratch, "export")
    assert main(["import", "--dumps", golden_dir, "--out", out, "--export", export]) == 0
    for folder, file_name, header in vocab.GRAPH_TABLES.values():
        assert os.path.isdir(os.path.join(out, folder))
        with open(os.path.join(export, file_name), encoding="utf-8") as f:
            assert f.readline().rstrip("\n") == header

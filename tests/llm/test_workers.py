"""What Python functions leave behind on the executors."""

from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace

from rdfloom.llm.workers import map_batches


def _resident() -> int:
    """Bytes of memory that this process holds."""
    return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")


def test_a_finished_task_gives_its_memory_back(spark):
    kept = []

    def hungry(batches):
        blocks = [b"x" * 100_000 for _ in range(3000)]
        kept.append(blocks[-1])  # at the end of the heap, so that the rest isn't freed by itself
        del blocks
        yield from batches

    here = SimpleNamespace(sparkSession=spark, mapInArrow=lambda function, schema: function)
    before = _resident()
    assert list(map_batches(here, hungry, "n long")([1, 2])) == [1, 2]
    assert _resident() - before < 100_000_000

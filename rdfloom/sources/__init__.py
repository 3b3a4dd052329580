"""Sources: N-Triples dumps and exported graph tables."""

from rdfloom.sources.dumps import Dumps, load_dumps, locate_dump, read_dump, scan_dump_lines

__all__ = ["Dumps", "load_dumps", "locate_dump", "read_dump", "scan_dump_lines"]

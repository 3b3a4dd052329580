"""Reading N-Triples dumps as lines.

A dump is read in place as text, plain or bz2-compressed (Spark splits and
decompresses bz2 itself), or from a Parquet table with one ``value`` column
holding one line per row. Either way the result is a DataFrame ``value string``
with one row per line, nothing trimmed or dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom import vocab

_SUFFIXES = (".parquet", ".nt.bz2", ".nt", ".bz2", ".txt")


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read one dump as ``value string``, one row per line.

    Parquet input must have a ``value`` column; anything else is read as text,
    which covers ``.nt`` and ``.nt.bz2`` files and folders of parts.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select(F.col("value").cast("string"))
    return spark.read.option("lineSep", "\n").text(path)


def _on_storage(spark: SparkSession, path: str):
    """The file system that holds ``path``, local or shared, and the path as it names it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def is_present(spark: SparkSession, path: str) -> bool:
    files, found = _on_storage(spark, path)
    return files.exists(found)


def is_file(spark: SparkSession, path: str) -> bool:
    files, found = _on_storage(spark, path)
    return files.exists(found) and files.getFileStatus(found).isFile()


def locate_dump(spark: SparkSession, folder: str, name: str) -> str:
    """Find the file or folder holding dump ``name`` in ``folder``, on any storage Spark reads."""
    for suffix in _SUFFIXES:
        candidate = f"{folder.rstrip('/')}/{name}{suffix}"
        if is_present(spark, candidate):
            return candidate
    raise FileNotFoundError(f"no dump named {name} in {folder}")


@dataclass(frozen=True)
class Dumps:
    """The dumps of one import, by table name, each ``value string``."""

    tables: Mapping[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def names(self) -> tuple[str, ...]:
        return tuple(self.tables)

    def tagged(self, names: Iterable[str] | None = None) -> DataFrame:
        """Bag union of the chosen dumps with a ``dump`` column naming each row's table."""
        chosen = list(names) if names is not None else list(self.tables)
        frames = [
            self.tables[n].select(F.lit(n).alias("dump"), F.col("value")) for n in chosen
        ]
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out


def load_dumps(
    spark: SparkSession, folder: str, names: Iterable[str] | Mapping[str, str] = vocab.DUMPS
) -> Dumps:
    """Load the named dumps from ``folder``, each found by its table name.

    Where files are called otherwise, as in other languages, ``names`` maps each table name to that of its file.
    """
    files = names if isinstance(names, Mapping) else {n: n for n in names}
    return Dumps({n: read_dump(spark, locate_dump(spark, folder, file)) for n, file in files.items()})


def scan_dump_lines(dumps: Dumps, names: Iterable[str] | None = None) -> DataFrame:
    """Every line of every dump, unchanged: ``dump, value``."""
    return dumps.tagged(names)

"""Writing graph tables as unquoted tab-separated text for a bulk graph loader.

A table goes to a directory of text parts. The header is a one-row,
one-partition frame placed first in a union, so it is the first line of the
first part and appears nowhere else. Overwrite mode makes a rerun replace the
earlier output. Fields are not quoted; tab, CR and LF inside a value become
spaces so every line keeps its field count.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.functions.rows import tsv_line


def format_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``line``: each row rendered as tab-joined fields in ``columns`` order, no header."""
    return df.select(tsv_line(*columns).alias("line"))


def header_frame(spark: SparkSession, header: str, column: str = "value") -> DataFrame:
    """A one-row frame in exactly one partition, so it is partition 0 of a union it leads."""
    return spark.range(0, 1, 1, numPartitions=1).select(F.lit(header).alias(column))


def write_graph_tsv(df: DataFrame, path: str, header: str, columns: Sequence[str]) -> None:
    """Write ``df`` to directory ``path`` as header-first TSV parts, replacing earlier output."""
    lines = format_rows(df, columns).select(F.col("line").alias("value"))
    header_frame(df.sparkSession, header).unionByName(lines).write.mode("overwrite").text(path)


def write_tables_apart(tables: Mapping[str, tuple[DataFrame, str, Sequence[str]]], places: DataFrame, path: str) -> None:
    """Write the tables of many graphs at once, those of each graph to a folder of their own.

    ``places`` has one column and a row per graph; each table, given as frame, header and written columns, has that column too. A
    table goes to ``<path>/<column>=<value>/table=<name>``, header first; one without rows has just the header. Rows are
    spread by range, so a large graph is written by many tasks and a small one to few files.
    """
    (place,) = places.columns
    first = F.explode(F.array(*[F.struct(F.lit(name).alias("table"), F.lit(header).alias("value")) for name, (_, header, _) in tables.items()]))
    headers = places.coalesce(1).select(place, first.alias("first")).select(place, "first.*")
    lines = [frame.select(place, F.lit(name).alias("table"), tsv_line(*columns).alias("value")) for name, (frame, _, columns) in tables.items()]
    spread = reduce(DataFrame.unionByName, lines).repartitionByRange(place, "table", "value")
    headers.unionByName(spread).write.partitionBy(place, "table").text(path)


def _part_files(files, folder) -> list:
    """The non-empty part files of a written folder, in order."""
    parts = [s for s in files.listStatus(folder) if s.getPath().getName().startswith("part-") and s.getLen()]
    return sorted((s.getPath() for s in parts), key=lambda path: path.getName())


def merge_to_file(lines: DataFrame, header: str, target: str, staging_root: str) -> None:
    """Write ``lines`` (column ``value``) as the single file ``target``, header first.

    The parts are written in parallel to a staging folder made for this call and joined on storage: by
    linking their blocks where the file system can do that, as HDFS does, otherwise by copying their bytes
    one after the other through a small buffer. No row is shuffled or sorted. The result then replaces
    ``target`` by a rename.
    """
    spark = lines.sparkSession
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop, spark.sparkContext._jsc.hadoopConfiguration()
    staged = f"{staging_root.rstrip('/')}/merge-{uuid.uuid4().hex}"
    header_frame(spark, header).unionByName(lines).write.mode("errorifexists").text(staged)
    folder, target_path = hadoop.fs.Path(staged), hadoop.fs.Path(target)
    files = folder.getFileSystem(conf)
    first, *rest = _part_files(files, folder)
    if rest and files.hasPathCapability(first, "fs.capability.paths.concat"):
        sources = spark.sparkContext._gateway.new_array(hadoop.fs.Path, len(rest))
        for i, part in enumerate(rest):
            sources[i] = part
        files.concat(first, sources)
    elif rest:
        merged = hadoop.fs.Path(folder, "merged")
        out = files.create(merged)
        for part in (first, *rest):
            read = files.open(part)
            hadoop.io.IOUtils.copyBytes(read, out, conf, False)
            read.close()
        out.close()
        first = merged
    files.mkdirs(target_path.getParent())
    options = spark.sparkContext._gateway.new_array(hadoop.fs.Options.Rename, 1)
    options[0] = hadoop.fs.Options.Rename.OVERWRITE
    hadoop.fs.FileContext.getFileContext(target_path.toUri(), conf).rename(first, target_path, options)
    files.delete(folder, True)


def put_in_place(spark: SparkSession, staged: str, out_dir: str, tables: Sequence[str]) -> None:
    """Move the finished folders ``tables`` from ``staged`` to ``out_dir``.

    Folders that stood there before are kept in a folder ``.earlier-...`` beside them.
    """
    path, conf = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, spark.sparkContext._jsc.hadoopConfiguration()
    files, earlier = path(out_dir).getFileSystem(conf), f"{out_dir}/.earlier-{uuid.uuid4().hex}"
    for table in tables:
        target = path(f"{out_dir}/{table}")
        if files.exists(target):
            files.mkdirs(path(earlier))
            if not files.rename(target, path(f"{earlier}/{table}")):
                raise OSError(f"cannot move {target} to {earlier}")
        if not files.rename(path(f"{staged}/{table}"), target):
            raise OSError(f"cannot move {table} from {staged} to {out_dir}")
    files.delete(path(staged), True)

"""Session helpers: where shared intermediate output goes, and a session
builder for running the import from the command line.

Lineage is cut by reliable checkpoints in the folder the session names in
``spark.checkpoint.dir``, which on a cluster must be shared storage. Only a
local session without that setting gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Folders this process made in the checkpoint folder, for ``release_scratch``.
_MADE: list[str] = []


def _named_checkpoint_dir(spark: SparkSession) -> str | None:
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only where none is named.

    A session on a cluster must name shared storage in ``spark.checkpoint.dir``;
    a machine-local folder would be lost with its executor. A local session
    without the setting gets a fresh temporary folder.
    """
    named = _named_checkpoint_dir(spark)
    if named:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(named)
        return spark.sparkContext.getCheckpointDir()
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage "
            "(for example an HDFS or object-store path) before running the import"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rdfloom-checkpoints-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run's output, inside the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    _MADE.append(f"{base}/{name}-{uuid.uuid4().hex}")
    return _MADE[-1]


def freeze(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder and read back.

    Cuts the lineage like a checkpoint, survives lost executors, and lets each
    later reader load only the columns it needs.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def arrange(df: DataFrame, column: str) -> DataFrame:
    """``df`` dealt out by ``column`` into as many parts as Spark's shuffles have.

    Kept with ``persist(DISK_ONLY)``, a table that is joined on ``column`` in every round of a job stays where it is; only the
    other table is sent, and with the hint ``shuffle_hash`` on that one nothing is sorted.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), column)


def release_scratch(spark: SparkSession) -> None:
    """Delete the intermediate tables and job output this process put in the checkpoint folder.

    Call it when no DataFrame returned so far is needed any more.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    while _MADE:
        path = jvm.org.apache.hadoop.fs.Path(_MADE.pop())
        path.getFileSystem(conf).delete(path, True)


def build_session(app_name: str = "rdfloom", master: str | None = None) -> SparkSession:
    """A session tuned for the import: adaptive execution with skew splitting on."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()

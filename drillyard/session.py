"""Session settings and the shared working folder.

Jobs that write intermediate tables (pipeline layers, streaming state,
lineage-cutting checkpoints) put them under the folder named by
``spark.checkpoint.dir``, which on a cluster is a shared file system every
executor can reach. The setting is read from the session; a local session
without it gets a fresh folder of its own, a cluster session without it is an
error, since an executor-local temporary folder would lose data when an
executor is lost.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "drillyard.warehouse.dir"

#: Of stored tables: a third smaller than Spark's default.
COMPRESSION = "zstd"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app: str = "drillyard",
    checkpoint_dir: str | None = None,
    driver_memory: str | None = None,
) -> SparkSession:
    """A session with the settings the warehouse expects: UTC session time
    zone, adaptive execution (with skew-join splitting) and no web UI.
    ``checkpoint_dir`` becomes ``spark.checkpoint.dir``, the shared folder."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder (``spark.checkpoint.dir``).

    Local sessions without the setting get a new folder, which is also
    registered as the checkpoint folder so ``DataFrame.checkpoint`` works.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="drillyard-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a (shared) folder to write to."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """Where published layers and stream states live, so that later sessions find
    them: the setting ``drillyard.warehouse.dir``, else ``warehouse`` in the shared folder."""
    return (spark.conf.get(WAREHOUSE_CONF, None) or f"{shared_dir(spark)}/warehouse").rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared working folder for one run."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def save_table(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` as Parquet under the shared folder and reads it back: later
    steps start from files that every executor can reach, so nothing is computed
    twice and a lost executor costs only its own tasks."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_any(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, without rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@contextmanager
def scratch_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A new folder under the shared one that is deleted at the end of the ``with`` block,
    so nothing that is still to run may read from it."""
    path = new_run_dir(spark, purpose)
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def scratch_table(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """As ``save_table``, for a table that is only needed inside the ``with`` block."""
    with scratch_dir(df.sparkSession, purpose) as path:
        df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)

"""Session helpers: a tuned builder and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library relies on.  ANSI mode stays on (Spark's default), so
# every division and cast in the library is written to be safe under it.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "airlake",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is ``spark.checkpoint.dir`` as the session names it, or the checkpoint
    folder set on its context.  Only a local session may leave both out: it
    gets a fresh folder of its own.  On a cluster that is an error, as
    executors could not read a folder of the driver's machine.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir())
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="airlake-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared root for one run."""
    return f"{shared_root(spark)}/airlake/{purpose}-{uuid.uuid4().hex[:12]}"


# Intermediate tables that this process has written and not yet removed.
_written: list[str] = []


def materialize(df: DataFrame, purpose: str, *parts: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared root and continue from the files.

    This cuts the lineage (a lost executor recomputes from the files, not from
    the sources), computes the input exactly once -- a reliable checkpoint
    would compute it a second time to save it -- and gives the planner the
    real size of the result.  A reader of some values of the columns ``parts``
    opens only their files.  :func:`remove_intermediates` deletes the files.
    """
    path = fresh_folder(df.sparkSession, purpose)
    _written.append(path)
    df.write.mode("errorifexists").parquet(path, partitionBy=list(parts) or None)
    return df.sparkSession.read.parquet(path)


def remove_intermediates(spark: SparkSession) -> int:
    """Delete the intermediate tables that this process wrote; returns their number.

    Call it once the results that were built on them are written or collected:
    a result that still reads them cannot be computed afterwards.
    """
    removed = 0
    while _written:
        path = spark._jvm.org.apache.hadoop.fs.Path(_written.pop())
        removed += path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return removed

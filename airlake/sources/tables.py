"""Reading the star schema's tables from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Hidden columns that carry a row's stored position (file, row within file).
SOURCE_FILE = "_source_file"
SOURCE_ROW = "_source_row"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of the folder, ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(source_dir, name))


def read_star(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The fact table and its two dimensions: (flights, airlines, airports)."""
    return (read_table(spark, source_dir, "flights"),
            read_table(spark, source_dir, "airlines"),
            read_table(spark, source_dir, "airports"))


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over the cluster's cores before CPU-heavy row work.

    A large table already arrives as many more splits than there are cores
    and is returned unchanged; only an input with fewer partitions than the
    default parallelism (a single small file, say) is redistributed.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep Spark's own split sizes.
        return df
    return df.repartition(cores) if parts < cores else df


def with_stored_position(df: DataFrame) -> DataFrame:
    """Add the file path and the row's index within that file.

    ``df`` must be a plain file scan.  The pair is a stable identity of a
    stored row -- repeated rows get different positions -- and the order
    the rows stand in their files.
    """
    return df.select("*", F.col("_metadata.file_path").alias(SOURCE_FILE),
                     F.col("_metadata.row_index").alias(SOURCE_ROW))

"""Continuous Bronze ingest of landed flight files.

The lines of a landed file may reach the stream in one micro-batch or in
several, header first or last.  Each batch therefore stores its lines, takes
all lines seen so far of the files that it touches, and checks and parses
these files anew; of a file handled more than once, the last batch counts.
So the result does not depend on how the lines are spread over part files.
Stored lines are parted by batch and by a hash of their file's name, and a batch
opens only the parts of the batches that brought lines of its files.

Every write replaces only the partition of its batch id, so a batch replayed
after a stop writes the same rows again instead of adding them: with the
checkpointed progress this makes every file land exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from airlake.plans.lake import bronze_rows, loadable_lines
from airlake.schemas import BRONZE_FLIGHT_SCHEMA, LANDING_SCHEMA
from airlake.session import materialize
from airlake.sources.landing import file_checks, lines_from_text_batch

BATCH_COLUMN = "_batch_id"
_BATCH = [StructField(BATCH_COLUMN, IntegerType())]
PART_COLUMN, PARTS = "_file_part", 256
LINE_STORE = StructType([*LANDING_SCHEMA.fields, StructField(PART_COLUMN, IntegerType()), *_BATCH])
ROW_STORE = StructType(BRONZE_FLIGHT_SCHEMA.fields + _BATCH)
FILE_STORE = StructType([StructField("file_name", StringType()), StructField("status", StringType()),
                         StructField("reason", StringType()), *_BATCH])


def _write_partition(df: DataFrame, path: str, batch_id: int, *parts: str) -> None:
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts, BATCH_COLUMN).parquet(path))


def ingest_batch(lines: DataFrame, batch_id: int, bronze_path: str, files_path: str,
                 lines_path: str) -> None:
    """Store the batch's lines, then check and parse every file that they belong to.

    The touched files' names filter the stored lines; only those files are read whole.
    """
    spark = lines.sparkSession
    part = F.pmod(F.xxhash64("file_name"), F.lit(PARTS)).cast("int")
    _write_partition(lines.select(*LANDING_SCHEMA.names, part.alias(PART_COLUMN)), lines_path, batch_id,
                     PART_COLUMN)
    stored = spark.read.schema(LINE_STORE).parquet(lines_path)
    new = stored.where(F.col(BATCH_COLUMN) == batch_id)
    parts = [row[0] for row in new.select(PART_COLUMN).distinct().collect()]
    batches = [batch_id]
    if batch_id:
        known = spark.read.schema(FILE_STORE).parquet(files_path).where(F.col(BATCH_COLUMN) < batch_id)
        batches += [row[0] for row in known.join(new.select("file_name").distinct(), "file_name", "left_semi")
                    .select(BATCH_COLUMN).distinct().collect()]
    seen = stored.where(F.col(PART_COLUMN).isin(parts) & F.col(BATCH_COLUMN).isin(batches))
    whole = materialize(seen.select(*LANDING_SCHEMA.names).join(
        new.select("file_name").distinct(), "file_name", "left_semi"), "landed-files")
    status = materialize(file_checks(whole), "file-status")
    _write_partition(bronze_rows(loadable_lines(whole, status)), bronze_path, batch_id)
    _write_partition(status, files_path, batch_id)


def start_bronze_stream(lines: DataFrame, checkpoint: str, bronze_path: str, files_path: str,
                        lines_path: str, available_now: bool = True,
                        text_files: bool = False) -> StreamingQuery:
    """Start ingesting a stream of landed lines (or raw text files when ``text_files``)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = lines_from_text_batch(batch) if text_files else batch
        ingest_batch(rows, batch_id, bronze_path, files_path, lines_path)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_files(spark: SparkSession, files_path: str) -> DataFrame:
    """The latest status of every landed file, with the batch that set it."""
    latest = spark.read.schema(FILE_STORE).parquet(files_path).groupBy("file_name").agg(
        F.max_by(F.struct("status", "reason", BATCH_COLUMN), BATCH_COLUMN).alias("last"))
    return latest.select("file_name", "last.*")


def read_bronze(spark: SparkSession, bronze_path: str, files_path: str) -> DataFrame:
    """Rows of every accepted file, from the last batch that handled it."""
    loaded = read_files(spark, files_path).where("status = 'loaded'").select(
        "file_name", BATCH_COLUMN)
    rows = spark.read.schema(ROW_STORE).parquet(bronze_path)
    return rows.join(loaded, ["file_name", BATCH_COLUMN], "left_semi").drop(BATCH_COLUMN)


def read_rejects(spark: SparkSession, files_path: str) -> DataFrame:
    """``file_name`` and ``reason`` of every rejected file."""
    return read_files(spark, files_path).where("status = 'rejected'").select("file_name", "reason")

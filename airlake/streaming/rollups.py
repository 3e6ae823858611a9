"""Silver rollups maintained continuously over a stream of flight rows.

The stream's aggregation keeps the additive rollup state (sums and counts
per key) in Spark's checkpointed state store, so

* rows may arrive in any order and in any batches: a late row for an old
  day simply updates that day's state (no watermark drops it);
* stopping the query and starting it again from its checkpoint resumes from
  the last committed batch, with no row counted twice or lost.

Every micro-batch writes the finished rollup of all keys (the state is
bounded by the number of days, carriers or airports, not by the rows) over
the result table.  A replayed batch writes the same table again, so the
result is exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airlake.operators import rollups

BATCH_BYTES = 1 << 30
_KINDS = {"daily": rollups.DAILY, "monthly": rollups.MONTHLY, "airport": rollups.BY_AIRPORT}


def read_table_stream(spark: SparkSession, source_dir: str, name: str, schema: StructType,
                      files_per_batch: int | None = None) -> DataFrame:
    """A folder's ``<name>.parquet`` as a file stream: new files are new batches.

    A batch takes ``files_per_batch`` files or, without it, files of ``BATCH_BYTES`` together: every
    batch costs the same tasks and state commits, however small its files are.
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)
    return reader.parquet(path)


def start_rollup_stream(flights: DataFrame, kind: str, checkpoint: str, output: str,
                        available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start the ``kind`` rollup ('daily', 'monthly' or 'airport') over a flights stream.

    ``available_now`` processes what has arrived and stops; otherwise the
    query runs continuously with the given ``processing_time`` trigger.
    """
    rollup = _KINDS[kind]
    state = rollups.tally(flights, rollup.keys)

    def publish(batch: DataFrame, batch_id: int) -> None:
        rollup.finish(batch).write.mode("overwrite").parquet(output)

    writer = (state.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_rollup_stream(flights: DataFrame, kind: str, checkpoint: str, output: str) -> DataFrame:
    """Process everything available, stop, and return the result table."""
    query = start_rollup_stream(flights, kind, checkpoint, output)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return flights.sparkSession.read.parquet(output)

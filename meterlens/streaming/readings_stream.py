"""Structured Streaming job that cleans raw readings as they land.

Raw files dropped into a landing folder are read as a stream with a declared
schema.  Each micro-batch is merged into a ``ReadingStore`` with the same
rule as the batch job: the streaming checkpoint keeps the source progress,
and the store's log keeps the deduplication state, so no reading is dropped
for arriving late and a restarted query neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlens import schemas
from meterlens.streaming.store import ReadingStore, merge_run


def raw_reading_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw readings landing as Parquet files, oldest files first."""
    reader = spark.readStream.schema(schemas.RAW_READINGS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def start_clean_stream(
    store: ReadingStore,
    stream: DataFrame,
    buildings: DataFrame,
    rollups: bool = False,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the query that merges each micro-batch into ``store``.

    A micro-batch is labelled by its batch id; Spark replays an unfinished
    batch id with the same input after a restart, which rewrites the same
    log partition.  ``available_now`` drains what has landed and stops;
    otherwise the query runs on ``processing_time`` triggers.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_run(store, batch.withColumn("batch", F.lit(f"s{batch_id:010d}")), buildings, rollups)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", store.path("stream_checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def drain(store: ReadingStore, stream: DataFrame, buildings: DataFrame, rollups: bool = False) -> None:
    """Run the stream until every landed file is merged, then stop."""
    query = start_clean_stream(store, stream, buildings, rollups, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

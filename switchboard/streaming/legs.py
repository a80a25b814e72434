"""Incremental leg ingestion with Structured Streaming.

Leg extracts land in a folder over time. A file stream names each new file once, and every batch of new files is
read, cleaned and written just as the batch ingest does, as a load of its own in the same leg table. A batch
that is repeated after a stop replaces what it had written, so each file's rows are in the table exactly once.
The checkpoint must live on shared storage (under ``spark.checkpoint.dir``). Run it on a schedule (process what has
arrived, then stop) or continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from switchboard.sources.legs import ingest_legs, read_leg_extract

#: What a stream of whole files offers; their content is never read through it.
FILES = "path string, modificationTime timestamp, length long, content binary"


def dataset_pattern(path: str) -> str:
    """``path`` as a glob pattern matching only itself.

    The file source lists a folder, or the files a pattern matches; a
    one-character class on the last character makes a dataset stored as a
    single file readable as a stream as well as one stored as a folder.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_new_files(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The paths of files that land in ``landing``, as a stream."""
    reader = spark.readStream.format("binaryFile").schema(FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing).select("path")


def start_leg_ingest(files: DataFrame, table: str, checkpoint: str, fmt: str = "csv", name: str = "stream",
                     available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Ingest the extracts that ``files`` names into the leg table at ``table``.

    ``name`` tells the loads of this stream from those of others; it belongs to the checkpoint, which counts them.
    """
    def ingest(batch: DataFrame, number: int) -> None:
        paths = sorted(row["path"] for row in batch.collect())
        if paths:
            ingest_legs(read_leg_extract(batch.sparkSession, paths, fmt), table, f"{name}-{number}")

    writer = files.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_arrived_legs(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        fmt: str = "csv", name: str = "stream") -> None:
    """Ingest every extract that has arrived in ``landing`` since the last run, then return."""
    query = start_leg_ingest(read_new_files(spark, landing), table, checkpoint, fmt, name)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

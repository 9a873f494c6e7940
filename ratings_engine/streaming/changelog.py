"""Idempotent per-micro-batch output folders.

``foreachBatch`` may run a micro-batch again after a failure, with the same
batch id and the same input.  Each batch therefore overwrites its own
``epoch=<id>`` folder: a replay replaces its earlier output instead of adding
to it, which together with the query checkpoint gives exactly-once results.
Readers fold the epochs with an order-independent rule (a max or a sum).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader


def epoch_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")
    return write


def read_epochs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written so far (without the epoch column); empty before the first batch."""
    try:
        with_epoch = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
        df = spark.read.schema(with_epoch).parquet(path)
        return df.drop("epoch")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def arriving_files(spark: SparkSession, schema: T.StructType, files_per_trigger: int | None) -> DataStreamReader:
    """A reader whose micro-batches take so many files at most; None takes all that are present.

    A micro-batch costs the same few jobs for one file as for a thousand, and the
    streams that keep tables read them anew each time.  So a backlog is caught up
    with in one batch, in time that grows with the backlog and not with its square.
    """
    reader = spark.readStream.schema(schema)
    return reader if files_per_trigger is None else reader.option("maxFilesPerTrigger", files_per_trigger)


def run(query_writer, checkpoint: str, available_now: bool = True, name: str | None = None):
    """Starts a stream; with ``available_now`` processes everything present, then stops."""
    writer = query_writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
        return q
    return writer.start()

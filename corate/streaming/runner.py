"""Writes a stream to a store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from corate.sources.scratch import new_scratch_path, scratch_scope
from corate.sources.store import Batch, Store


def stream_to_store(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[Batch, DataFrame], None],
    interval: str | None = None,
) -> None:
    """Call ``process_batch`` for each micro-batch, passing the store batch to write to and the input rows.

    Returns once all currently available data has been processed. If a trigger ``interval`` such as
    ``"1 minute"`` is given, the query runs until it is stopped.

    The checkpoint is kept inside the store. On restart, Spark replays the last micro-batch with the
    same batch ID, and it is skipped if the store has already committed it.
    """
    spark = store.spark

    def write_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"stream-{batch_id}"
        with scratch_scope(spark):
            # Stateful operators must run exactly once per micro-batch, even if the batch is skipped.
            staging_path = new_scratch_path(spark)
            batch_df.write.parquet(staging_path)
            if not store.has(batch_name):
                with store.batch(batch_name) as batch:
                    process_batch(
                        batch, spark.read.schema(batch_df.schema).parquet(staging_path)
                    )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.path}/progress")
        .trigger(**trigger)
        .foreachBatch(write_micro_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

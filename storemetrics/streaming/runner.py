"""Run a streaming query into a store with exactly-once micro-batch processing."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from storemetrics.scratch import temporary_tables
from storemetrics.sources.store import Change, Store


@dataclass(frozen=True)
class TriggerConfig:
    """Streaming trigger settings. By default the query processes all available data in one micro-batch and stops.

    Set `every` to an interval such as "1 minute" to poll for new files until the query is stopped. `max_files`
    limits the number of files that a micro-batch reads from each source.
    """

    every: str | None = None
    max_files: int | None = None


CATCH_UP_TRIGGER = TriggerConfig()
# Every batch adds folders, so a long-running stream compacts them periodically to keep the store's manifest small.
_BATCHES_PER_COMPACTION = 200


def run_stream(
    name: str,
    df: DataFrame,
    store_dir: str | None,
    process_batch: Callable[[Change, DataFrame], None],
    trigger: TriggerConfig,
) -> Store:
    """Call `process_batch(change, batch)` for each micro-batch of `df`, and return the updated store.

    On restart, Spark replays the last batch from its checkpoint, which is kept in the store. The batch id is
    committed together with the batch's writes, so an already committed batch is skipped. A batch is a fixed set
    of Parquet files, so `process_batch` may scan it several times, reading only the columns it needs each time.
    """
    folder = Store(df.sparkSession, store_dir).folder
    last_batch_key = f"{name}.last_batch"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, folder)
        if batch_id <= store.note(last_batch_key, -1):
            return
        with temporary_tables(store.spark), store.change() as change:
            process_batch(change, batch)
            change.note(last_batch_key, batch_id)
        if (batch_id + 1) % _BATCHES_PER_COMPACTION == 0:
            with store.change() as change:
                for table in store.tables().values():
                    change.compact(table, most_folders=_BATCHES_PER_COMPACTION // 2)

    query = (
        df.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{folder}/_checkpoints/{name}")
        .trigger(
            **(
                {"processingTime": trigger.every}
                if trigger.every
                else {"availableNow": True}
            )
        )
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return Store(df.sparkSession, folder)

"""Store maintenance: read tables, compact small files and list unreferenced directories."""

from pyspark.sql import DataFrame, SparkSession

from storemetrics.session import create_local_df
from storemetrics.sources.store import Store


def stored_table(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """Read a store table by name, such as `alert_logs` or `quarantine`."""
    store = Store(spark, store_dir)
    if name not in store.tables():
        raise LookupError(
            f"{store_dir} has no table {name!r}; it has: {', '.join(sorted(store.tables()))}"
        )
    return store.read(store.tables()[name])


def compact_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compact the small files written by batch and streaming jobs, and return the unreferenced directories.

    Nothing is deleted, because a reader on an older snapshot may still need those directories.
    """
    store = Store(spark, store_dir)
    with store.change() as change:
        for table in store.tables().values():
            change.compact(table)
    unused_folders = (
        (name, folder)
        for name, table in store.tables().items()
        for folder in store.unused_folders(table)
    )
    return create_local_df(
        spark, unused_folders, "table_name string, unused_folder string"
    )

"""Export of a full store as plain Parquet tables for external tools."""

from functools import partial
from operator import itemgetter
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from storemetrics.dashboards.refresh import dashboard_tables
from storemetrics.dashboards.users import all_activity
from storemetrics.session import create_local_df, run_concurrently
from storemetrics.sources.catalog import read_current_entries, publish_catalog_version
from storemetrics.sources.shop import STORED_FACT_TABLES, Shop
from storemetrics.sources.tables import DIMENSIONS, FACTS, Table, read_table


def publish_store(spark: SparkSession, store_dir: str, target_dir: str) -> DataFrame:
    """Publish a store's seven tables, `all_activity` and the dashboard tables as a new version in `target_dir`.

    Returns the version's (edition, table_name, path) entries, which external readers find in the latest file in
    ``<target_dir>/catalog``. Previously published fact data is reused if unchanged, so a fact table
    may have several paths.
    """
    shop = Shop(spark, store_dir)
    previous_entries = read_current_entries(spark, target_dir)
    to_write = {table.name: shop.read(table) for table in DIMENSIONS}
    to_write |= {
        table.name: table.conform(df).drop("day")
        for table, df in dashboard_tables(shop).items()
    }
    to_write["all_activity"] = all_activity(spark, store_dir)
    entries, new_sources = [], {}
    for table in FACTS:
        live_sources = _list_sources(shop, table)
        reused = [
            entry
            for entry in previous_entries
            if entry["table_name"] == table.name
            and set() < set(entry["sources"]) <= live_sources
        ]
        new_sources[table.name] = live_sources.difference(
            *(entry["sources"] for entry in reused)
        )
        if new_sources[table.name] or not reused:
            df = (
                _read_sources(shop, table, new_sources[table.name])
                if reused
                else shop.read(table)
            )
            to_write[table.name] = table.conform(df)
        entries += reused

    paths = {name: f"{target_dir}/{name}/{uuid4().hex}" for name in to_write}
    run_concurrently(
        spark,
        *(partial(df.write.parquet, paths[name]) for name, df in to_write.items()),
    )
    entries += [
        {
            "table_name": name,
            "path": paths[name],
            "sources": sorted(new_sources.get(name, ())),
        }
        for name in to_write
    ]
    catalog_rows = map(
        itemgetter("edition", "table_name", "path"),
        publish_catalog_version(spark, target_dir, entries),
    )
    return create_local_df(
        spark, catalog_rows, "edition int, table_name string, path string"
    )


def _list_sources(shop: Shop, table: Table) -> set[str]:
    """Return a fact table's immutable source paths: its live store directories and the origin, if still used."""
    origin = None if shop.owns(table) else shop.store.note("origin")
    return {*shop.store.live_folders(table), *filter(None, [origin])}


def _read_sources(shop: Shop, table: Table, sources: set[str]) -> DataFrame:
    origin = shop.store.note("origin")
    df = table.conform(
        shop.store.read_folders(STORED_FACT_TABLES[table], sources - {origin})
    )
    return df.union(read_table(shop.spark, origin, table)) if origin in sources else df

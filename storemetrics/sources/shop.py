"""A common interface for reading the shop's seven tables from a plain data directory or a store."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.operators.calendar import ALL_DAYS, Days
from storemetrics.session import run_concurrently
from storemetrics.sources import folders, tables
from storemetrics.sources.store import Change, Store
from storemetrics.sources.tables import Table

STORED_FACT_TABLES = {
    tables.VIEWS: tables.STORED_VIEWS,
    tables.ORDERS: tables.STORED_ORDERS,
    tables.ITEMS: tables.STORED_ITEMS,
}


class Shop:
    """Reader for the shop's tables in `source`, with the fact tables filtered to `days`.

    A store references an initial data directory, its origin, without copying it: a table is the union of the
    origin's rows and those loaded since, until a job replaces it with `overwrite_table`. Until then, the
    origin's fact tables must not change, or ids could collide.
    """

    def __init__(self, spark: SparkSession, source: str | Store, days: Days = ALL_DAYS):
        self.spark = spark
        self.store = source if isinstance(source, Store) else Store(spark, source)
        self.days = days

    @classmethod
    def for_loading(
        cls,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None,
        *required_tables: Table,
        start_empty: Iterable[Table] = (),
    ) -> "Shop":
        """Open a store for loading, after validating the schemas of the `required_tables` read from its origin.

        A new store uses `data_dir` as its origin, except for the tables listed in `start_empty`.
        """
        shop = cls(spark, Store(spark, store_dir))
        origin = shop.store.note("origin")
        origin_tables = (table for table in required_tables if not shop.owns(table))
        run_concurrently(
            spark,
            *(
                partial(tables.read_verified, spark, origin or data_dir, table)
                for table in origin_tables
            ),
        )
        if origin is None:
            with shop.store.change() as change:
                change.note("origin", folders.qualify_path(spark, str(data_dir)))
                for table in start_empty:
                    change.note(f"owned.{table.name}", True)
        return shop

    def during(self, days: Days) -> "Shop":
        """Return a `Shop` on the same store with its date filter replaced by `days`."""
        return Shop(self.spark, self.store, days)

    @property
    def brands(self) -> DataFrame:
        return self.read(tables.BRANDS)

    @property
    def categories(self) -> DataFrame:
        return self.read(tables.CATEGORIES)

    @property
    def customers(self) -> DataFrame:
        return self.read(tables.CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.read(tables.PRODUCTS)

    @property
    def views(self) -> DataFrame:
        return self.days.filter(self.read(tables.VIEWS), "view_timestamp")

    @property
    def orders(self) -> DataFrame:
        return self.days.filter(self.read(tables.ORDERS), "order_timestamp")

    @property
    def items(self) -> DataFrame:
        """A superset of the items of `orders`: only the store's date-partitioned items can be pruned."""
        return self.read(tables.ITEMS)

    def read(self, table: Table) -> DataFrame:
        """Read a table. Fact tables include their provenance columns, which are null for the origin's rows."""
        stored_table = STORED_FACT_TABLES.get(table, table)
        partitions = self.days if stored_table.partition else None
        if self.owns(table):
            df = self.store.read(stored_table, partitions)
        else:
            df = tables.read_table(
                self.spark, self.store.note("origin", self.store.folder), stored_table
            )
            if self.store.has(stored_table):
                df = df.unionByName(self.store.read(stored_table, partitions))
        return df.drop("event_date") if stored_table.partition else df

    def span(self) -> Days | None:
        """Return the date range from the first to the last view or order, or None if there are none."""
        if self.owns(tables.VIEWS) and self.owns(tables.ORDERS):
            partitions = self.store.partitions(tables.VIEWS) | self.store.partitions(
                tables.ORDERS
            )
            days = [date.fromisoformat(day) for day in partitions if day in self.days]
            return Days(min(days), max(days)) if days else None
        timestamps_df = (
            self.views.select("view_timestamp")
            .union(self.orders.select("order_timestamp"))
            .toDF("time")
        )
        return Days.spanning(timestamps_df, "time")

    def loaded_days(self) -> Days | None:
        """Return the range of load dates processed by daily loads, or None if none has run.

        Feed timestamps can be years off, so use this rather than `span` to track a store's load progress.
        """
        bounds = self.store.note("loaded_days")
        return bounds and Days(*map(date.fromisoformat, bounds))

    def elapsed(self) -> Days | None:
        """Return `span`, but ending on the last load date if there is one."""
        event_range = self.span()
        load_range = self.loaded_days()
        return (
            Days(event_range.first, load_range.last)
            if event_range and load_range
            else event_range
        )

    def row_count(self, table: Table) -> int:
        """Return the table's total row count from the store's metadata, falling back to a full count."""
        cached_count = self.store.row_count(table)
        return (
            self.during(ALL_DAYS).read(table).count()
            if cached_count is None
            else cached_count
        )

    def last_id(self, table: Table) -> int:
        """Return the highest id assigned in `table`. Only the first load has to scan the table for it.

        Foreign key values count as assigned; otherwise a new row could match orphaned rows and change past metrics.
        """
        if (cached_id := self.store.note(f"last_id.{table.name}")) is not None:
            return cached_id
        ids_df = self.read(table).select("id")
        for child, fk_column, parent in tables.FOREIGN_KEYS:
            if parent == table and self._has(child):
                ids_df = ids_df.union(self.read(child).select(fk_column))
        return ids_df.agg(F.max("id")).first()[0] or 0

    def owns(self, table: Table) -> bool:
        """Return whether the store holds all of `table`, so that the origin's copy is no longer read."""
        return self.store.note(f"owned.{table.name}", False)

    def _has(self, table: Table) -> bool:
        origin = self.store.note("origin", self.store.folder)
        return self.owns(table) or folders.exists(
            self.spark, tables.table_path(origin, table)
        )


def extend_loaded_days(change: Change, days: Days) -> None:
    """Extend the store's `loaded_days` range to include `days`."""
    bounds = [*change.store.note("loaded_days", ()), str(days.first), str(days.last)]
    change.note("loaded_days", [min(bounds), max(bounds)])


def record_last_id(change: Change, table: Table, last_id: int | None) -> None:
    """Record the highest id assigned in `table`; None makes the next load recompute it."""
    change.note(f"last_id.{table.name}", last_id)


def overwrite_table(change: Change, table: Table, df: DataFrame) -> None:
    """Overwrite `table` with `df`, superseding both the origin's rows and everything loaded since."""
    change.replace(table, df)
    change.note(f"owned.{table.name}", True)

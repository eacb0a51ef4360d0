"""Track incremental ingestion of the view and basket feeds.

A load date may span several files that arrive at different times, and a file may contain several dates. Progress is
therefore tracked per (file, load date), and a fully ingested file isn't read again unless it changes.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemetrics.operators.calendar import Days
from storemetrics.session import create_local_df
from storemetrics.sources.store import Change, Store
from storemetrics.sources.tables import BASKET_FEED, VIEW_FEED, Table, read_verified

_FILE_ID_SQL = "concat_ws(' ', _metadata.file_path, _metadata.file_size, unix_micros(_metadata.file_modification_time))"


class Feeds:
    """Incremental reader for a data directory's view and basket feeds, with progress tracked per loader."""

    def __init__(self, store: Store, data_dir: str, loader_name: str):
        self._spark = store.spark
        self._progress = Table(
            f"{loader_name}_files",
            "file string, load_date date, taken boolean",
            ("file", "load_date"),
        )
        # Safe to collect: one row per (file, load date) is about the size of Spark's own file listing for the feeds.
        progress = (
            store.read(self._progress).collect() if store.has(self._progress) else []
        )
        self._taken = {
            (file, load_date)
            for file, load_date, is_ingested in progress
            if is_ingested
        }
        completed_files = {file for file, _ in self._taken} - {
            file for file, _, is_ingested in progress if not is_ingested
        }
        self._feeds = [
            read_verified(self._spark, data_dir, feed)
            .filter(~F.expr(_FILE_ID_SQL).isin(completed_files))
            .withColumn("file", F.expr(_FILE_ID_SQL))
            for feed in (VIEW_FEED, BASKET_FEED)
        ]
        views, baskets = (feed.select("file", "load_date") for feed in self._feeds)
        self._waiting = (
            set(map(tuple, views.union(baskets).dropna().distinct().collect()))
            - self._taken
        )

    def load_dates(self) -> Days | None:
        """Return the range from the earliest to the latest load date ever received, or None if there are none."""
        dates = [load_date for _, load_date in self._taken | self._waiting]
        return Days(min(dates), max(dates)) if dates else None

    def waiting_dates(self, days: Days) -> set[date]:
        """Return the load dates in `days` that have pending data."""
        return {load_date for _, load_date in self._waiting_on(days)}

    def waiting(self, days: Days) -> list[DataFrame]:
        """Return the pending views and baskets for the given load dates."""
        pending_keys = create_local_df(
            self._spark, self._waiting_on(days), "file string, load_date date"
        )
        filtered_feeds = (days.filter(feed, "load_date") for feed in self._feeds)
        return [
            feed.join(pending_keys, pending_keys.columns, "left_semi").drop("file")
            for feed in filtered_feeds
        ]

    def mark_taken(self, change: Change, days: Days) -> None:
        """Mark all pending data for the given load dates as ingested, as part of `change`."""
        ingested_keys = self._taken | self._waiting_on(days)
        progress = [(*key, key in ingested_keys) for key in self._taken | self._waiting]
        change.replace(
            self._progress,
            create_local_df(self._spark, progress, self._progress.ddl).coalesce(1),
        )

    def _waiting_on(self, days: Days) -> set[tuple[str, date]]:
        return {
            (file, load_date)
            for file, load_date in self._waiting
            if str(load_date) in days
        }

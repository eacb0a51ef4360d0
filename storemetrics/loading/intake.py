"""Validate incoming views and baskets and transform them into fact rows. Shared by all fact loaders.

Rows are deduplicated against earlier loads by source key. A redelivered row is an exact duplicate with the
same event date, so only the matching partitions of the store are read. As with a database sequence,
rejected rows still consume ids.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemetrics.loading.quarantine import quarantine, refused
from storemetrics.operators.calendar import ALL_DAYS, Days
from storemetrics.operators.constraints import (
    violation_reasons,
    with_orphan_ids,
    with_parent,
)
from storemetrics.operators.ordering import numbered
from storemetrics.plans.sales import basket_lines
from storemetrics.quality.rules import get_basket_rules, get_item_rules, get_view_rules
from storemetrics.scratch import materialize
from storemetrics.session import run_concurrently
from storemetrics.sources.shop import Shop, record_last_id
from storemetrics.sources.store import Change, collect_partition_values
from storemetrics.sources.tables import (
    BASKET_FEED,
    ITEMS,
    ORDERS,
    REMOVED_ORDERS,
    REMOVED_VIEWS,
    STORED_ITEMS,
    STORED_ORDERS,
    STORED_VIEWS,
    VIEWS,
    VIEW_FEED,
    Table,
)


@dataclass(frozen=True)
class Intake:
    """Validated feed data, ready to be written to the store.

    `facts` holds the valid rows for each fact table and `refusals` the rows to quarantine. `offered` holds
    unaggregated (load_date, views, orders, items) counts covering both valid and rejected rows.
    """

    facts: dict[Table, DataFrame]
    last_ids: dict[Table, int]
    refusals: DataFrame
    offered: DataFrame

    def __add__(self, other: "Intake") -> "Intake":
        return Intake(
            self.facts | other.facts,
            self.last_ids | other.last_ids,
            self.refusals.union(other.refusals),
            self.offered.union(other.offered),
        )

    def write(self, change: Change, load_dates: Days = ALL_DAYS) -> None:
        """Append the valid facts for `load_dates` and quarantine all rejected rows."""
        for table, rows in self.facts.items():
            change.append(table, load_dates.filter(rows, "load_date"))
            record_last_id(change, table, self.last_ids[table])
        quarantine(change, self.refusals)


def validate_feeds(shop: Shop, view_feed: DataFrame, basket_feed: DataFrame) -> Intake:
    """Validate the view and basket feeds concurrently."""
    views, baskets = run_concurrently(
        shop.spark,
        partial(screen_views, shop, view_feed),
        partial(screen_baskets, shop, basket_feed),
    )
    return views + baskets


def screen_views(shop: Shop, feed: DataFrame) -> Intake:
    """Validate new views and assign ids ordered by load date, then source key."""
    new_views = _filter_new_rows(
        shop, feed, "view_key", "view_timestamp", STORED_VIEWS, REMOVED_VIEWS
    )
    joined = with_orphan_ids(
        new_views, feed, {"customer_id": shop.customers, "product_id": shop.products}
    )
    validated = joined.select(
        *new_views.columns, violation_reasons(get_view_rules()).alias("reasons")
    )
    views, last_id = numbered(
        validated, ["load_date", "view_key"], after=shop.last_id(VIEWS)
    )
    return Intake(
        {STORED_VIEWS: views.filter("reasons IS NULL")},
        {STORED_VIEWS: last_id},
        refused(views, VIEW_FEED),
        views.selectExpr("load_date", "1 AS views", "0 AS orders", "0 AS items"),
    )


def screen_baskets(shop: Shop, feed: DataFrame) -> Intake:
    """Validate new baskets and split them into orders and items, priced from the catalogue.

    A basket is rejected if any item is invalid. Lines are numbered once: an item's id is derived from its line
    number and an order's id from its first line number, so no join is needed to link them.
    """
    new_baskets = _filter_new_rows(
        shop, feed, "basket_key", "order_timestamp", STORED_ORDERS, REMOVED_ORDERS
    )
    lines = basket_lines(with_parent(new_baskets, "customer_id", shop.customers))
    lines = with_parent(lines, "product_id", shop.products, "price")
    violations = F.concat_ws(
        ",",
        violation_reasons(get_basket_rules()),
        F.when(F.col("item_no") > 0, violation_reasons(get_item_rules())),
    )
    (lines, line_count), last_order_id, last_item_id = run_concurrently(
        shop.spark,
        partial(
            numbered,
            lines.withColumn("faults", violations),
            ["load_date", "basket_key", "item_no"],
            "line",
        ),
        partial(shop.last_id, ORDERS),
        partial(shop.last_id, ITEMS),
    )
    rejected_baskets = materialize(
        lines.filter("faults != ''")
        .select("basket_key", F.explode(F.split("faults", ",")).alias("fault"))
        .groupBy("basket_key")
        .agg(F.array_join(F.array_sort(F.collect_set("fault")), ",").alias("reasons"))
    )
    valid_lines = lines.join(rejected_baskets, "basket_key", "left_anti").withColumns(
        {
            "order_id": F.col("line")
            - F.greatest("item_no", F.lit(1))
            + 1
            + last_order_id,
            "price_at_purchase": F.col("price"),
        }
    )
    return Intake(
        {
            STORED_ORDERS: valid_lines.filter("item_no <= 1").withColumn(
                "id", F.col("order_id")
            ),
            STORED_ITEMS: valid_lines.filter("item_no >= 1").withColumn(
                "id", F.col("line") + last_item_id
            ),
        },
        {
            STORED_ORDERS: last_order_id + line_count,
            STORED_ITEMS: last_item_id + line_count,
        },
        refused(feed.join(rejected_baskets, "basket_key"), BASKET_FEED).distinct(),
        lines.selectExpr(
            "load_date",
            "0 AS views",
            "int(item_no <= 1) AS orders",
            "int(item_no >= 1) AS items",
        ),
    )


def _filter_new_rows(
    shop: Shop,
    feed: DataFrame,
    key_col: str,
    timestamp_col: str,
    fact_table: Table,
    removed_table: Table,
) -> DataFrame:
    with_event_date = feed.withColumn("event_date", F.to_date(timestamp_col))
    event_dates = (
        collect_partition_values(with_event_date, "event_date")
        if shop.store.partitions(fact_table)
        else ()
    )
    loaded_keys = (
        shop.store.read(fact_table, event_dates)
        .select(key_col)
        .union(shop.store.read(removed_table, event_dates).select(key_col))
    )
    return with_event_date.dropDuplicates([key_col]).join(
        loaded_keys, key_col, "left_anti"
    )

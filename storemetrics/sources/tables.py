"""The declared schemas of the shop's tables and feeds, and typed readers for them."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storemetrics.sources import folders

# File streams skip files that are more than maxFileAge older than the latest one; 100,000 years disables that.
_UNLIMITED_FILE_AGE = "36500000d"


class SchemaMismatchError(ValueError):
    """A declared column is missing from a table's files or has a different type."""


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema (as DDL), key columns and optional partition column."""

    name: str
    ddl: str
    key: tuple[str, ...] = ("id",)
    partition: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from `df` in schema order, cast to the declared types."""
        return df.selectExpr(
            *(
                f"CAST({field.name} AS {field.dataType.simpleString()})"
                for field in self.schema
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with this table's schema that the optimizer knows to be empty."""
        null_exprs = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        )
        return spark.range(0).selectExpr(*null_exprs).filter("false")


BRANDS = Table("brands", "id bigint, name string")
CATEGORIES = Table("categories", "id bigint, name string")
CUSTOMERS = Table(
    "customers", "id bigint, full_name string, email string, phone string, city string"
)
PRODUCTS = Table(
    "products",
    "id bigint, name string, category_id bigint, brand_id bigint, price decimal(10,2)",
)
VIEWS = Table(
    "product_views",
    "id bigint, customer_id bigint, product_id bigint, view_timestamp timestamp_ntz",
)
ORDERS = Table(
    "shop_orders", "id bigint, customer_id bigint, order_timestamp timestamp_ntz"
)
ITEMS = Table(
    "order_items",
    "id bigint, order_id bigint, product_id bigint, quantity int, price_at_purchase decimal(10,2)",
)
DIMENSIONS = (BRANDS, CATEGORIES, CUSTOMERS, PRODUCTS)
FACTS = (VIEWS, ORDERS, ITEMS)
# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    (PRODUCTS, "category_id", CATEGORIES),
    (PRODUCTS, "brand_id", BRANDS),
    (VIEWS, "customer_id", CUSTOMERS),
    (VIEWS, "product_id", PRODUCTS),
    (ORDERS, "customer_id", CUSTOMERS),
    (ITEMS, "order_id", ORDERS),
    (ITEMS, "product_id", PRODUCTS),
)

VIEW_FEED = Table(
    "view_feed",
    "view_key bigint, load_date date, customer_id bigint, product_id bigint, view_timestamp timestamp_ntz",
    key=("view_key",),
)
BASKET_FEED = Table(
    "basket_feed",
    "basket_key string, load_date date, customer_id bigint, order_timestamp timestamp_ntz,"
    " items array<struct<product_id: bigint, quantity: int>>",
    key=("basket_key",),
)
CUSTOMER_FEED = Table(
    "customer_feed",
    "line_no bigint, full_name string, email string, phone string, city string",
    key=("line_no",),
)
PRODUCT_FEED = Table(
    "product_feed",
    "line_no bigint, brand_name string, category_name string, model_word string, raw_price decimal(18,4)",
    key=("line_no",),
)
ALERT_RULES = Table(
    "alert_rules",
    "rule_no bigint, rule_set string, alert_type string, metric string, threshold decimal(38,10),"
    " places int, template string",
    key=("rule_no",),
)


def _partition_by_event_date(table: Table, provenance_ddl: str) -> Table:
    return replace(
        table,
        ddl=f"{table.ddl}, {provenance_ddl}, event_date date",
        partition="event_date",
    )


# In a store, facts are partitioned by event date (items by their order's date) and have provenance columns
# identifying their feed delivery. These are null for historical rows that were not loaded from a feed.
STORED_VIEWS = _partition_by_event_date(VIEWS, "view_key bigint, load_date date")
STORED_ORDERS = _partition_by_event_date(ORDERS, "basket_key string, load_date date")
STORED_ITEMS = _partition_by_event_date(ITEMS, "item_no int, load_date date")
# Duplicates removed by a repair, each with the surviving row's id. Their source keys still count as loaded.
REMOVED_VIEWS = _partition_by_event_date(
    Table("removed_views", "id bigint, kept_id bigint"), "view_key bigint"
)
REMOVED_ORDERS = _partition_by_event_date(
    Table("removed_orders", "id bigint, kept_id bigint"), "basket_key string"
)


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of `table` in `data_dir`: a single Parquet file or a directory of them."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from `data_dir` with its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_verified(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Like `read_table`, but raise `SchemaMismatchError` if a column is missing or has the wrong type.

    Spark would otherwise read a missing column as nulls.
    """
    actual_types = dict(spark.read.parquet(table_path(data_dir, table)).dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in table.schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table.name}: {'; '.join(mismatches)}")
    return read_table(spark, data_dir, table)


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, max_files: int | None = None
) -> DataFrame:
    """Read a table as a file stream, with at most `max_files` files per micro-batch.

    Raises `FileNotFoundError` if the table's path doesn't exist; an empty directory is allowed.
    """
    path = table_path(data_dir, table)
    if not folders.exists(spark, path):
        raise FileNotFoundError(
            f"{path} doesn't exist; a stream reads a data folder, not a store"
        )
    reader = spark.readStream.schema(table.schema).option(
        "maxFileAge", _UNLIMITED_FILE_AGE
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if folders.is_directory(spark, path):
        return reader.parquet(path)
    # A file stream accepts a single file only through a glob pattern.
    return reader.parquet(f"{data_dir}/{{{table.name}}}.parquet")

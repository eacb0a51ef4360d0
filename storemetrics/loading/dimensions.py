"""Load and update the catalogue and customer dimension tables."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.functions.figures import clamp_price
from storemetrics.functions.text import product_label
from storemetrics.loading.quarantine import as_record, quarantine, refused
from storemetrics.operators.constraints import max_length, violation_reasons
from storemetrics.operators.keys import (
    insert_if_absent,
    last_per_key,
    require_resolved,
    resolve_names,
)
from storemetrics.operators.ordering import Numbered, numbered, number_separately
from storemetrics.quality.rules import (
    MAX_PRODUCT_NAME_LENGTH,
    get_customer_rules,
    get_product_rules,
)
from storemetrics.scratch import materialize
from storemetrics.session import run_concurrently
from storemetrics.sources.shop import Shop, record_last_id, overwrite_table
from storemetrics.sources.tables import (
    BRANDS,
    CATEGORIES,
    CUSTOMERS,
    CUSTOMER_FEED,
    DIMENSIONS,
    PRODUCTS,
    PRODUCT_FEED,
    Table,
    read_verified,
)

# Maps each inserted record to its source feed row. Products have no natural key, so the row's
# fingerprint is used to prevent duplicate inserts on a rerun.
DIMENSION_LOG = Table(
    "dimension_log",
    "table_name string, line_no bigint, id bigint, label string, price decimal(10,2), fingerprint string",
    key=("table_name", "id"),
)


def load_dimensions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert new products, brands, categories and customers from the feeds.

    All four tables are updated atomically. Invalid rows and rows with a duplicate email are quarantined.
    Returns one row per record inserted from these feed rows by any run, with its id and its name or email.
    """
    shop = Shop.for_loading(
        spark, data_dir, store_dir, BRANDS, CATEGORIES, PRODUCTS, CUSTOMERS
    )
    log = shop.store.read(DIMENSION_LOG)
    product_feed, customer_feed = (
        read_verified(spark, data_dir, feed).withColumn(
            "fingerprint", F.sha2(as_record(feed), 256)
        )
        for feed in (PRODUCT_FEED, CUSTOMER_FEED)
    )
    products = _validate_products(product_feed.join(log, "fingerprint", "left_anti"))
    customers = customer_feed.join(log, "fingerprint", "left_anti").withColumn(
        "reasons", violation_reasons(get_customer_rules())
    )

    products, customers, *last_ids = run_concurrently(
        spark,
        partial(materialize, products),
        partial(materialize, customers),
        *(partial(shop.last_id, table) for table in DIMENSIONS),
    )
    valid_dfs = (df.filter("reasons IS NULL") for df in (products, customers))
    inserts = _new_records(shop, *valid_dfs, dict(zip(DIMENSIONS, last_ids)))
    rejected_customers = customers.join(
        inserts[CUSTOMERS].rows, "line_no", "left_anti"
    ).fillna({"reasons": "email:unique"})
    log_entries = reduce(
        DataFrame.union,
        (_log_entries(table, records.rows) for table, records in inserts.items()),
    )
    with shop.store.change() as change:
        for table, (rows, last_id) in inserts.items():
            if shop.owns(table):
                change.append(table, rows)
            else:
                overwrite_table(
                    change, table, shop.read(table).union(table.conform(rows))
                )
            record_last_id(change, table, last_id)
        change.append(DIMENSION_LOG, log_entries)
        quarantine(
            change,
            refused(products, PRODUCT_FEED),
            refused(rejected_customers, CUSTOMER_FEED),
        )

    feed_fingerprints = product_feed.select("fingerprint").union(
        customer_feed.select("fingerprint")
    )
    return log_entries.unionByName(
        log.join(feed_fingerprints, "fingerprint", "left_semi")
    ).drop("fingerprint")


def resolve_product_keys(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Look up the brand and category ids of each product feed row; `unresolved` shows which lookups failed.

    With `strict`, an unknown name raises `UnknownNameError` instead.
    """
    shop = Shop(spark, data_dir)
    products = _with_product_keys(shop.read(PRODUCT_FEED), shop.brands, shop.categories)
    if strict:
        require_resolved(products, "brand_name", "brand_id")
        require_resolved(products, "category_name", "category_id")
    no_brand = F.col("brand_id").isNull()
    no_category = F.col("category_id").isNull()
    unresolved = (
        F.when(no_brand & no_category, "both")
        .when(no_brand, "brand")
        .when(no_category, "category")
    )
    return products.select(
        "line_no", "brand_id", "category_id", unresolved.alias("unresolved")
    )


def merge_customer_updates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the customer feed by email, using the latest valid row for each email.

    Returns the merged table, with `action` set to "inserted", "updated" or "kept".
    """
    shop = Shop.for_loading(spark, data_dir, store_dir, CUSTOMERS)
    feed = read_verified(spark, data_dir, CUSTOMER_FEED).withColumn(
        "reasons", violation_reasons(get_customer_rules())
    )
    attributes = F.struct("full_name", "phone", "city")
    latest = last_per_key(feed.filter("reasons IS NULL"), "email", "line_no")
    latest = materialize(latest.select("email", "line_no", attributes.alias("offered")))

    existing = shop.customers.select("email", "id", attributes.alias("stored"))
    inserts, last_id = numbered(
        latest.join(existing, "email", "left_anti"),
        ["line_no"],
        after=shop.last_id(CUSTOMERS),
    )
    stored = F.col("stored")
    incoming = F.col("offered")
    action = (
        F.when(stored.isNull(), "inserted")
        .when(incoming != stored, "updated")
        .otherwise("kept")
    )
    merged = (
        existing.join(latest, "email", "left")
        .unionByName(inserts, allowMissingColumns=True)
        .withColumns({"current": F.coalesce(incoming, stored), "action": action})
        .select("email", "id", "current.*", "action")
    )
    with shop.store.change() as change:
        overwrite_table(change, CUSTOMERS, merged)
        record_last_id(change, CUSTOMERS, last_id)
        quarantine(change, refused(feed, CUSTOMER_FEED))
    return merged


def _validate_products(products: DataFrame) -> DataFrame:
    name = product_label(
        F.col("brand_name"), F.col("category_name"), F.col("model_word")
    )
    rules = [*get_product_rules(), *max_length(name=MAX_PRODUCT_NAME_LENGTH)]
    enriched = products.withColumns(
        {"name": name, "price": clamp_price(F.col("raw_price"))}
    )
    return enriched.withColumn("reasons", violation_reasons(rules))


def _with_product_keys(
    products: DataFrame, brands: DataFrame, categories: DataFrame
) -> DataFrame:
    with_brand_id = resolve_names(products, "brand_name", brands, "brand_id")
    return resolve_names(with_brand_id, "category_name", categories, "category_id")


def _new_records(
    shop: Shop, products: DataFrame, customers: DataFrame, last_ids: Mapping[Table, int]
) -> dict[Table, Numbered]:
    """Build the records to insert into each table from valid feed rows, assigning ids in `line_no` order."""

    def get_new_names(table: Table, column: str) -> DataFrame:
        names = products.select("line_no", "fingerprint", F.col(column).alias("name"))
        return insert_if_absent(names, shop.read(table), "name", "line_no")

    records = {
        BRANDS: get_new_names(BRANDS, "brand_name"),
        CATEGORIES: get_new_names(CATEGORIES, "category_name"),
        PRODUCTS: products,
        CUSTOMERS: insert_if_absent(customers, shop.customers, "email", "line_no"),
    }
    inserts = number_separately(records, ["line_no"], "id", last_ids)
    brands, categories = (
        shop.read(t).union(t.conform(inserts[t].rows)) for t in (BRANDS, CATEGORIES)
    )
    products_with_keys = _with_product_keys(inserts[PRODUCTS].rows, brands, categories)
    return inserts | {PRODUCTS: Numbered(products_with_keys, inserts[PRODUCTS].last)}


def _log_entries(table: Table, records: DataFrame) -> DataFrame:
    log_columns = {
        "table_name": F.lit(table.name),
        "label": F.col("email" if table == CUSTOMERS else "name"),
        "price": F.col("price") if table == PRODUCTS else F.lit(None),
    }
    return DIMENSION_LOG.conform(records.withColumns(log_columns))

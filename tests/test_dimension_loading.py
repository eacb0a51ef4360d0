"""Tests for the dimension loaders. All customer data and invalid feed rows are synthetic."""

from decimal import Decimal

import pytest

from storemetrics.loading.dimensions import merge_customer_updates, resolve_product_keys
from storemetrics.operators.keys import UnknownNameError
from storemetrics.sources.shop import Shop
from tests.shops import append_parquet_files
from tests.support import SimulatedCrash, rows, stopping

PRODUCT_FEED = [
    (1, "Gamma", "Audio", "mIC pro", Decimal("1000.125")),
    (2, "Gamma", "Audio", "mIC pro", Decimal("1000.125")),
    (3, "Alpha", "Stands", "one", Decimal("999999")),
    (4, "Never added", "Audio", None, Decimal("1")),
]
CUSTOMER_FEED = [
    (1, "New", "new@example.com", "1", "Казань"),
    (2, "Newer", "new@example.com", "2", "Казань"),
    (3, "Customer 1", "c1@example.com", "001", "Казань"),
    (4, "Customer 2", "c2@example.com", "0" * 21, "Казань"),
]


@pytest.fixture
def fed_shop(make_shop):
    return make_shop(product_feed=PRODUCT_FEED, customer_feed=CUSTOMER_FEED)


def sizes(spark, store_dir):
    shop = Shop(spark, store_dir)
    return [
        df.count()
        for df in (shop.brands, shop.categories, shop.products, shop.customers)
    ]


def test_strict_key_resolution_reports_unknown_names(spark, fed_shop, make_shop):
    with pytest.raises(UnknownNameError, match="brand_name: 'Gamma', 'Never added'"):
        resolve_product_keys(spark, fed_shop, strict=True)
    known_names_dir = make_shop(product_feed=[(1, "Beta", "Audio", None, None)])
    assert rows(resolve_product_keys(spark, known_names_dir, strict=True)) == [
        (1, 2, 1, None)
    ]


def test_customer_merge_is_idempotent_and_atomic(spark, fed_shop, store_dir):
    merged_df = merge_customer_updates(spark, fed_shop, store_dir)
    assert rows(merged_df.filter("action != 'kept'")) == [
        ("c1@example.com", 1, "Customer 1", "001", "Казань", "updated"),
        ("new@example.com", 6, "Newer", "2", "Казань", "inserted"),
    ]
    stored_customers = rows(Shop(spark, store_dir).customers)
    assert (
        rows(merge_customer_updates(spark, fed_shop, store_dir), "action")
        == [("kept",)] * 6
    )

    append_parquet_files(
        fed_shop, customer_feed=[(9, "Renamed", "c3@example.com", "3", "")]
    )
    with stopping({1}), pytest.raises(SimulatedCrash):
        merge_customer_updates(spark, fed_shop, store_dir)
    assert rows(Shop(spark, store_dir).customers) == stored_customers

"""Test query plan properties that matter at scale: scans, shuffles and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from storemetrics.jobs import JOBS
from storemetrics.operators import skew
from storemetrics.plans.sales import sold_items
from storemetrics.products.browse_rank import product_browse_rank
from tests.support import rows


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "active_users",
        "category_popularity",
        "check_foreign_keys",
        "cohort_retention",
        "priced_order_lines",
        "product_viewer_conversion",
        "revenue_drilldown",
        "store_reference_audit",
        "weekly_city_stats",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, small_shop, plan_of, name
):
    assert not re.findall(
        r"EvalPython|InPandas|Cartesian|NestedLoop|Broadcast",
        plan_of(JOBS[name](spark, small_shop)),
    )


@pytest.mark.parametrize(
    "name", ["top_products_by_category", "sample_products_per_customer"]
)
def test_window_group_limit_applies_before_shuffle(spark, small_shop, plan_of, name):
    assert re.search(
        r"WindowGroupLimit.*Partial", plan_of(JOBS[name](spark, small_shop))
    )


def test_sessionization_without_skew_uses_one_shuffle(spark, small_shop, plan_of):
    assert plan_of(JOBS["browsing_sessions"](spark, small_shop)).count("Exchange") == 1


def test_city_rank_join_is_salted_for_non_buyers(spark, small_shop, plan_of):
    plan = plan_of(JOBS["customer_value"](spark, small_shop))
    assert re.search(r"SortMergeJoin \[city#\d+, revenue#\d+, lane#", plan)


def test_aqe_splits_skewed_order_and_product_joins(spark, plan_of, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    orders = spark.range(1000).selectExpr(
        "id", "id AS customer_id", "TIMESTAMP_NTZ '2025-06-09' AS order_timestamp"
    )
    products = spark.range(1000).selectExpr(
        "id", "id AS price", "1 AS category_id", "1 AS brand_id"
    )
    items = spark.range(90_000, numPartitions=8).selectExpr(
        "id",
        "if(id % 3 = 0, 1, id % 1000) AS order_id",
        "if(id % 3 = 1, 1, id % 997) AS product_id",
        "1 AS quantity",
        "1 AS price_at_purchase",
    )
    totals_df = sold_items(orders, items, products).selectExpr(
        "count(*)", "max(item_id)"
    )
    assert tuple(totals_df.collect()[0]) == (90_000, 89_999)
    assert plan_of(totals_df).count("SortMergeJoin(skew=true)") == 2


def test_find_hot_keys_returns_keys_with_large_row_share(spark):
    keys_df = spark.range(300_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    assert set(skew.find_hot_keys(keys_df, "key")) == {7, None}
    assert skew.find_hot_keys(keys_df.limit(1000), "key") == []


def test_salted_join_distributes_hot_and_null_keys_and_matches_left_join(
    spark, many_tasks
):
    keys_df = spark.range(90_000, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(50_000).selectExpr("id AS key", "-id AS value")
    hot_keys = skew.find_hot_keys_from_summary(
        keys_df.groupBy("key").count(), "key", F.col("count")
    )
    joined_df = skew.salted_join(keys_df, lookup_df, "key", hot_keys)

    assert set(hot_keys) == {7, None}
    assert rows(joined_df) == rows(keys_df.join(lookup_df, "key", "left"))
    assert max(
        rows(joined_df.groupBy("key", F.spark_partition_id()).count(), "count")
    ) <= (15_000,)


def force_skew_handling(monkeypatch):
    monkeypatch.setattr(skew, "_HARMLESS_ROWS", 0)
    monkeypatch.setattr(skew, "_SAMPLED_SHARE", 1.0)


def test_skew_handling_preserves_browse_rank_transition_counts(
    spark, odd_shop, monkeypatch, configure
):
    expected = rows(product_browse_rank(spark, odd_shop).drop("score"))
    force_skew_handling(monkeypatch)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert rows(product_browse_rank(spark, odd_shop).drop("score")) == expected

"""Recommend unseen products based on each customer's category affinity.

The model is a Dirichlet-multinomial: a customer's next product is drawn either from a category they have
viewed, in proportion to the number of products they viewed in it, or from the whole shop. In both cases,
products are weighted by popularity. The strength of the global popularity prior is also estimated from the data.

Products are ranked by popularity within each `shelf`: one per category, plus a null shelf for the global
ranking. A customer's best products are always among the top unseen ones in their categories or globally, so
the results are exact without scoring every customer-product pair.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storemetrics.functions.figures import zero_if_null
from storemetrics.operators.keys import join_null_safe
from storemetrics.operators.ordering import with_running_values
from storemetrics.operators.skew import (
    find_hot_keys,
    isin_null_safe,
    repartition_by_size,
)
from storemetrics.scratch import materialize
from storemetrics.sources.shop import Shop

# Rankings are split into pages of this many products. A customer's views are stored as one 64-bit mask per page.
_PAGE_SIZE = 64
_SEEN_SLOTS = "bit_or(shiftleft(1L, slot))"
_PRIOR_RANGE = (1.0, 1e6)


def product_recommendations(
    spark: SparkSession, data_dir: str, places: int = 10, held_out_days: int = 14
) -> DataFrame:
    """Return each customer's top `places` unseen products, with the probability of each being viewed next.

    The last `held_out_days` days are held out for evaluation. Pass 0 to use all data.
    """
    shop = Shop(spark, data_dir)
    products = shop.products.selectExpr("id AS product_id", "category_id")
    views = shop.views.filter("customer_id IS NOT NULL").withColumn(
        "date", F.to_date("view_timestamp")
    )
    date_aggs = F.min("date").alias("first"), F.max("date").alias("last")
    pairs = _aggregate_per_customer(
        views,
        "product_id",
        shop.views.count(),
        find_hot_keys(views, "customer_id"),
        *date_aggs,
    )
    viewed = materialize(pairs.join(products, "product_id"))
    history = viewed.filter(
        F.datediff(viewed.agg(F.max("last")).scalar(), "first") >= held_out_days
    )
    return recommend(history, places)


def recommend(history: DataFrame, places: int) -> DataFrame:
    """(customer_id, place, product_id, score) from distinct (customer_id, product_id, category_id) rows."""
    rankings = materialize(_build_candidate_pages(history))
    ranked_views = history.join(rankings, "product_id")
    aggs = F.count("*").alias("viewed"), F.expr(
        f"{_SEEN_SLOTS} FILTER (WHERE page = 0) AS seen"
    )
    affinities = materialize(
        _aggregate_per_customer(
            ranked_views,
            "shelf",
            history.count(),
            find_hot_keys(history, "customer_id"),
            *aggs,
        )
    )
    prior = _prior_strength(affinities, rankings)
    category_weight = F.when(
        F.col("shelf").isNotNull(), F.col("viewed") * F.col("shelf_share")
    ).otherwise(0)
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("weight"), "product_id"
    )
    # Nearly all candidates are on first pages. Materialized separately, these are small enough to broadcast.
    first_page_candidates = _top_unseen_products(
        affinities.withColumn("page", F.lit(0)),
        materialize(rankings.filter("page = 0")),
        places,
    )
    later_page_candidates = _top_unseen_products(
        _extra_candidate_pages(affinities, ranked_views, places),
        rankings.filter("page > 0"),
        places,
    )
    candidates = first_page_candidates.unionByName(later_page_candidates).select(
        "customer_id",
        "product_id",
        (category_weight + prior * F.col("shop_share")).alias("weight"),
    )
    # Each customer has only a few candidates per category, so one shuffle by customer covers the remaining steps.
    return (
        repartition_by_size(
            candidates, ["customer_id"], affinities.count() * min(places, _PAGE_SIZE)
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("weight").alias("weight"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .join(affinities.filter("shelf IS NULL"), "customer_id")
        .select(
            "customer_id",
            "place",
            "product_id",
            (F.col("weight") / (F.col("viewed") + prior)).alias("score"),
        )
    )


def _aggregate_per_customer(
    df: DataFrame, column: str, size: int, hot_keys: list, *aggs: Column
) -> DataFrame:
    """Compute `aggs` by customer and `column`, where `size` is an upper bound on the number of groups.

    Most groups have one or two rows, so map-side aggregation would just hold a task's entire input in memory.
    It only helps for the customers in `hot_keys`, who have too many rows for a single task.
    """
    non_skewed = repartition_by_size(
        df.filter(~isin_null_safe("customer_id", hot_keys)), ["customer_id"], size
    )
    result = non_skewed.groupBy("customer_id", column).agg(*aggs)
    if hot_keys:
        result = result.union(
            df.filter(isin_null_safe("customer_id", hot_keys))
            .groupBy("customer_id", column)
            .agg(*aggs)
        )
    return result


def _build_candidate_pages(history: DataFrame) -> DataFrame:
    """Return each product's page, slot and share of viewers in its category ranking and the global ranking."""
    popularity = history.groupBy("product_id", "category_id").agg(
        F.count("*").alias("viewers")
    )
    exploded = popularity.withColumn(
        "shelf", F.expr("explode(array_distinct(array(NULL, category_id)))")
    )
    ranked = with_running_values(
        exploded,
        [F.desc("viewers"), "product_id"],
        by=["shelf"],
        sums={"ahead": F.lit(1)},
    )
    totals = ranked.groupBy("shelf").agg(F.sum("viewers").alias("total"))
    return join_null_safe(ranked, totals, ["shelf"]).select(
        "product_id",
        "shelf",
        F.floor(F.col("ahead") / _PAGE_SIZE).alias("page"),
        (F.col("ahead") % _PAGE_SIZE).cast("int").alias("slot"),
        (F.col("viewers") / F.col("total")).alias("shelf_share"),
        (F.col("viewers") / totals.agg(F.max("total")).scalar()).alias("shop_share"),
    )


def _prior_strength(affinities: DataFrame, rankings: DataFrame) -> float:
    """Estimate the global prior's strength, as a pseudo-count of viewed products, by the method of moments.

    The prior gets weaker as a customer's products share a category more often than expected by chance.
    """
    pair_count = F.col("viewed") * (F.col("viewed") - 1.0)
    in_category = F.col("shelf").isNotNull()
    customers = affinities.groupBy("customer_id").agg(
        F.try_divide(
            F.sum(F.when(in_category, pair_count).otherwise(0)), F.max(pair_count)
        ).alias("alike")
    )
    categories = (
        rankings.filter(in_category)
        .groupBy("shelf")
        .agg(F.sum("shop_share").alias("share"))
    )
    observed, expected = customers.agg(
        F.avg("alike"), categories.selectExpr("sum(share * share)").scalar()
    ).first()
    min_prior, max_prior = _PRIOR_RANGE
    if observed is None or expected is None or observed <= expected:
        return max_prior
    return round(
        min(max((1 - observed) / (observed - expected), min_prior), max_prior), 3
    )


def _extra_candidate_pages(
    affinities: DataFrame, ranked_views: DataFrame, places: int
) -> DataFrame:
    """Return additional pages for the few customers who have viewed most of a ranking's first page.

    A page is needed if it has an unseen slot and the previous page has too few. `places` such pages are enough.
    """
    key = ["customer_id", "shelf"]
    is_exhausted = _PAGE_SIZE - F.bit_count("seen") < places
    exhausted = materialize(affinities.filter(is_exhausted).drop("seen"))
    customer_views = ranked_views.join(exhausted, "customer_id", "left_semi")
    pages = materialize(
        customer_views.groupBy(*key, "page").agg(F.expr(f"{_SEEN_SLOTS} AS seen"))
    )
    next_pages = pages.filter(is_exhausted).selectExpr(*key, "page + 1 AS page")
    extra_pages = (
        join_null_safe(next_pages, pages, [*key, "page"], "left")
        .filter(zero_if_null(F.bit_count("seen")) < _PAGE_SIZE)
        .withColumn("n", F.row_number().over(Window.partitionBy(key).orderBy("page")))
        .filter(F.col("n") <= places)
    )
    return join_null_safe(extra_pages.drop("n"), exhausted, key)


def _top_unseen_products(
    customer_pages: DataFrame, rankings: DataFrame, places: int
) -> DataFrame:
    """Return the products in the first `places` unseen slots of each page in `customer_pages`."""
    customer_pages = customer_pages.withColumn("seen", zero_if_null("seen"))
    last_slot = F.least(F.bit_count("seen") + places, F.lit(_PAGE_SIZE)) - 1
    unseen_before = F.expr("slot - bit_count(seen & ~shiftleft(-1L, slot))")
    slots = customer_pages.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), last_slot))
    )
    unseen = slots.filter((F.bit_get("seen", "slot") == 0) & (unseen_before < places))
    return join_null_safe(unseen, rankings, ["shelf", "page", "slot"])

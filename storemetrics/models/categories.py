"""Classify uncategorized products by name, brand and price.

The model is a decision list (Yarowsky, 1994). Each term in the catalogue predicts its most frequent category, and a
product takes the prediction of its most reliable term. The brand is one of the terms, so a product gets its brand's
most frequent category unless another term is more reliable. The model is a table with one row per term, joined to
the products, so it scales to any number of categories and terms.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storemetrics.scratch import materialize
from storemetrics.sources.shop import Shop

_TEST_EVERY = 5
# The z-score of the Wilson interval. A term's reliability is the Wilson lower bound of its hit rate.
_SMOOTHING = 2.0


def product_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product.

    `role` is "unlabelled" for products without a category. Labelled products whose id is a multiple of five
    form the "test" set, held out for evaluation, and the rest form the "train" set.
    """
    role = (
        F.when(F.col("category_id").isNull(), "unlabelled")
        .when(F.col("id") % _TEST_EVERY == 0, "test")
        .otherwise("train")
    )
    terms = Shop(spark, data_dir).products.select(
        F.col("id").alias("product_id"),
        "category_id",
        role.alias("role"),
        F.explode(_terms()).alias("term"),
    )
    votes = terms.join(
        materialize(_learn_rules(terms.filter("role = 'train'"))), "term", "left"
    )
    rule_priority = F.when(
        F.isnotnull("vote"),
        F.struct("reliability", F.col("term").startswith("brand:"), "term"),
    )
    return votes.groupBy("product_id", "category_id", "role").agg(
        F.max_by("vote", rule_priority).alias("predicted_category_id")
    )


def _terms() -> Column:
    """Extract a product's terms: Unicode name tokens, brand, log2 price bucket and a price-brand feature cross.

    Every product also gets the fallback term "product:", which predicts the most frequent category overall.
    """
    tokens = F.regexp_extract_all(
        F.lower(F.upper("name")), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    brand = F.concat_ws(":", F.lit("brand:"), "brand_id")
    price_bucket = F.concat_ws(":", F.lit("price:"), F.floor(F.log2("price")))
    attribute_terms = F.array(
        F.lit("product:"), brand, price_bucket, F.concat(price_bucket, brand)
    )
    return F.array_union(F.coalesce(tokens, F.array()), attribute_terms)


def _learn_rules(train_df: DataFrame) -> DataFrame:
    """Return one (term, vote, reliability) rule per term, breaking ties by lowest category id."""
    counts = train_df.groupBy("term", "category_id").count()
    hits = F.max("count")
    total = F.sum("count")
    z_squared = _SMOOTHING**2
    lower_bound = (
        hits
        + z_squared / 2
        - _SMOOTHING * F.sqrt(hits * (1 - hits / total) + z_squared / 4)
    ) / (total + z_squared)
    return counts.groupBy("term").agg(
        F.min_by("category_id", F.struct(-F.col("count"), "category_id")).alias("vote"),
        lower_bound.alias("reliability"),
    )

"""Ad hoc SQL queries over the shop's tables."""

from pyspark.sql import DataFrame, SparkSession

from storemetrics.dashboards.users import all_activity
from storemetrics.sources.shop import Shop
from storemetrics.sources.tables import DIMENSIONS, FACTS


def shop_sql(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Run a Spark SQL `query` against the seven fact and dimension tables and `all_activity`.

    `views` and `orders` are registered as aliases for `product_views` and `shop_orders`.
    """
    shop = Shop(spark, data_dir)
    tables = {
        table.name: shop.read(table).select(*table.columns)
        for table in (*DIMENSIONS, *FACTS)
    }
    for name, df in {
        **tables,
        "views": tables["product_views"],
        "orders": tables["shop_orders"],
    }.items():
        df.createOrReplaceTempView(name)
    all_activity(spark, data_dir)
    return spark.sql(query)

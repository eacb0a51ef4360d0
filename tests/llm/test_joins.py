from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest

from storemetrics.llm import joins
from tests.support import rows

SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@pytest.mark.parametrize("setting", ["false", "true"])
def test_concurrent_materializations_restore_session_config(
    spark, configure, monkeypatch, setting
):
    configure({SHUFFLE_CLEANUP_CONF_KEY: setting})
    dfs = [spark.range(1), spark.range(2)]
    started, released = ({id(df): Event() for df in dfs} for _ in range(2))

    def blocking_materialize(df):
        started[id(df)].set()
        assert released[id(df)].wait(60)

    monkeypatch.setattr(joins, "materialize", blocking_materialize)
    with ThreadPoolExecutor() as pool:
        futures = []
        for df in dfs:
            futures.append(pool.submit(joins.settle, df))
            assert started[id(df)].wait(60)
        for df, future in zip(dfs, futures, strict=True):
            released[id(df)].set()
            future.result()
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF_KEY) == setting


def test_join_totals_handles_skewed_null_and_regular_keys_without_broadcast(
    spark, as_if_large
):
    df = spark.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    joined = joins.join_totals(
        df, df.groupBy("key").count().toDF("key", "total"), "key"
    )
    assert dict(rows(joined.groupBy("total").count())) == {
        None: 30_000,
        1: 30_000,
        30_000: 30_000,
    }

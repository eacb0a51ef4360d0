"""Test that task count, not task size, grows with fact volume, regardless of the shuffle partition setting."""

from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from storemetrics.jobs import JOBS
from storemetrics.operators import skew
from tests.shops import june
from tests.support import SQL, assert_matches_sql, rows

VIEWS, ROWS_PER_TASK = 2400, 100


@pytest.fixture
def crowded_shop(make_shop, monkeypatch):
    """Create a dataset in which 600 customers each view four of 40 products across four days."""
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", ROWS_PER_TASK)
    return make_shop(
        products=[(n, f"Product {n}", None, None, 10) for n in range(40)],
        product_views=[
            (n, n // 4, n % 40, june(9 + n % 4, "10:00")) for n in range(VIEWS)
        ],
    )


@pytest.fixture
def widest_stage(spark):
    """Yield a function that returns the highest completed task count of any stage since the test started."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    tracker = sc.statusTracker()

    def get_max_task_count():
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        stages = (
            tracker.getStageInfo(stage_id)
            for job in jobs
            if job
            for stage_id in job.stageIds
        )
        return max(stage.numCompletedTasks for stage in stages if stage)

    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    yield get_max_task_count
    sc.setLocalProperty("spark.jobGroup.id", None)


def test_sessionization_task_size_is_bounded(spark, crowded_shop):
    sessions_df = JOBS["browsing_sessions"](spark, crowded_shop)
    assert_matches_sql(sessions_df, SQL["browsing_sessions"], crowded_shop)
    assert max(
        rows(sessions_df.groupBy(F.spark_partition_id()).sum("views"), "sum(views)")
    ) <= (2 * ROWS_PER_TASK,)


def test_recommendation_ranking_task_size_is_bounded(spark, crowded_shop):
    recs_df = JOBS["product_recommendations"](spark, crowded_shop, held_out_days=0)
    partition_sizes = [
        count for _, count in rows(recs_df.groupBy(F.spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == 600 * 10 and max(partition_sizes) <= 3 * ROWS_PER_TASK
    )

"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from storemetrics.sources import folders

# A Spark local property, inherited by the threads that the running job starts.
_TEMP_DIR_CONF_KEY = "storemetrics.temporary_folder"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="storemetrics-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in the scratch directory and read the result back.

    This truncates the lineage, avoids recomputation across consumers, and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{spark.sparkContext.getLocalProperty(_TEMP_DIR_CONF_KEY) or get_scratch_dir(spark)}/step-{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Redirect `materialize` output within the block to a temporary directory that is deleted on exit."""
    sc = spark.sparkContext
    temp_dir = new_scratch_path(spark, "temporary")
    previous_temp_dir = sc.getLocalProperty(_TEMP_DIR_CONF_KEY)
    fs, hadoop_path = folders.get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    sc.setLocalProperty(_TEMP_DIR_CONF_KEY, temp_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_TEMP_DIR_CONF_KEY, previous_temp_dir)
        fs.delete(hadoop_path, True)

"""Materialize intermediate results in shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from spendline.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary one if unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendline-"))
    return sc.getCheckpointDir()


def resolve_target_dir(spark: SparkSession, target: str | None) -> str:
    """Return a job's output directory: ``target`` if given, or a temporary one for a dry run."""
    return (
        TemporaryFolder(spark, get_checkpoint_dir(spark)).path
        if target is None
        else target
    )


def _round_trip_parquet(
    rows: DataFrame, temp_dir: TemporaryFolder, spark: SparkSession
) -> DataFrame:
    rows.write.parquet(f"{temp_dir.path}/rows")
    return spark.read.schema(rows.schema).parquet(f"{temp_dir.path}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table that is deleted on application exit.

    This truncates the lineage like ``checkpoint()``. Unlike a checkpoint, the table supports column
    pruning and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    return _round_trip_parquet(
        rows, TemporaryFolder(spark, get_checkpoint_dir(spark)), spark
    )


def materialize_counted(rows: DataFrame, count_expr: Column) -> tuple[DataFrame, int]:
    """Run :func:`materialize`, observing ``count_expr`` during the write to avoid an extra scan."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, count_expr.alias("count"))),
        observation.get["count"],
    )


@contextmanager
def materialized(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a block, for steps that run every micro-batch.

    See :func:`materialize`. The table is read with ``spark`` because the streaming query's own
    session may have adaptive query execution disabled.
    """
    with closing(TemporaryFolder(spark, get_checkpoint_dir(spark))) as temp_dir:
        yield _round_trip_parquet(rows, temp_dir, spark)

"""Materialize intermediate results as compressed Parquet tables in the cluster's shared storage."""

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from heatrun.sources.shared import WorkspaceTracker, create_workspace

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_GROUP_BYTES = 16 << 20


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage so it survives executor loss, clean up its shuffle files and read it back."""
    spark = frame.sparkSession
    location = f"{create_workspace(spark, 'stage')}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        frame.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            location, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(frame.schema).parquet(location)


def materialize_steps(
    frame: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply and materialize each step in order, then delete the previous result and the step's temporary tables."""
    stale_workspaces = WorkspaceTracker()
    for step in steps:
        with stale_workspaces:
            frame = step(frame)
        with WorkspaceTracker() as result_workspaces:
            frame = materialize(frame)
        stale_workspaces.release()
        stale_workspaces = result_workspaces
    return frame


def materialize_with_metrics(
    frame: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame, computing its row count ``n`` and the given aggregate metrics in the same pass."""
    observation = Observation()
    columns = (
        F.expr(f"{expr} AS {name}")
        for name, expr in {"n": "count(1)", **metrics}.items()
    )
    return materialize(frame.observe(observation, *columns)), observation.get

"""Helpers for inspecting Spark physical plans and shuffle metrics."""

import re
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import Future
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.support.datasets import Dataset

# Matches joins without a join key, row-at-a-time Python UDFs, and single-partition windows or sorts.
_UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort .*\n.*Exchange SinglePartition"
)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df: DataFrame) -> DataFrame:
    plan = get_physical_plan(df)
    assert not _UNSCALABLE_PLAN_PATTERN.search(plan), plan
    return df


def track_max_group_sizes(
    monkeypatch, module, function_name: str = "scan_groups"
) -> list[int]:
    """Patch a grouped Python scan in ``module`` and return a list that records each call's largest group size."""
    max_sizes = []
    original_scan = getattr(module, function_name)

    def record_and_scan(df: DataFrame, keys, *args) -> DataFrame:
        max_sizes.append(
            df.groupBy(*keys).count().groupBy().max("count").first()[0] or 0
        )
        return original_scan(df, keys, *args)

    monkeypatch.setattr(module, function_name, record_and_scan)
    return max_sizes


def measure_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle records written by its tasks."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle bytes written by its tasks."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, action)
    )


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def force_evaluation(*dfs: DataFrame) -> None:
    for df in dfs:
        df.write.format("noop").mode("overwrite").save()


def _checked_write(
    writer: DataFrameWriter, *args, write=DataFrameWriter.parquet, **options
) -> None:
    assert_scalable(writer._df)
    write(writer, *args, **options)


class PlanCheckedDataset(Dataset):
    """A dataset that fails any job whose result or intermediate Parquet writes have an unscalable physical plan."""

    def run(self, job: Callable[..., DataFrame], *args, **kwargs) -> DataFrame:
        with patch.object(DataFrameWriter, "parquet", _checked_write):
            return assert_scalable(super().run(job, *args, **kwargs))

    def collect_all(
        self, jobs: Mapping[str, Callable[..., DataFrame]]
    ) -> dict[str, Future]:
        # Threads enter and exit ``run`` in any order, so keep the patch active until they all finish.
        with patch.object(DataFrameWriter, "parquet", _checked_write):
            return super().collect_all(jobs)

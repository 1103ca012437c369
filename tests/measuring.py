"""Helpers for reading runtime metrics from Spark physical plans and stages."""

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession


def _walk_plan(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for i in range(node.children().size()):
        yield from _walk_plan(node.children().apply(i))


def get_plan_metric(df: DataFrame, node_name: str, metric_name: str) -> list[int]:
    """Return a metric's value for each matching plan node. The DataFrame must have been collected."""
    plan = df._jdf.queryExecution().executedPlan()
    return [
        node.metrics().apply(metric_name).value()
        for node in _walk_plan(plan)
        if node.nodeName() == node_name
    ]


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total number of input rows read by its Spark jobs."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if _stage_ran(spark, stage_id)
    )


def _stage_ran(spark: SparkSession, stage_id: int) -> bool:
    # In a long-running session, skipped stages are quickly evicted from the status store.
    return spark.sparkContext.statusTracker().getStageInfo(stage_id) is not None

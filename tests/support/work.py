"""Helpers for capturing Spark job counts, task metrics and physical plans."""

import json
import uuid
from contextlib import contextmanager
from types import SimpleNamespace


@contextmanager
def scheduled(spark):
    """Yield an object populated on exit with ``n_jobs`` and ``most_tasks`` (the maximum tasks per stage)."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stats = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stats
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stats.n_jobs, stats.most_tasks = get_job_count_and_max_tasks(spark, job_group)


def get_job_count_and_max_tasks(spark, job_group):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stages = [
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return len(job_ids), max(stage.numTasks for stage in stages if stage)


@contextmanager
def task_results(spark, parent):
    """Yield a list populated on exit with the number of bytes each task returned to the driver."""
    sizes = []
    with task_metrics(spark, parent) as tasks:
        yield sizes
    sizes += [task["Result Size"] for task in tasks]


@contextmanager
def task_metrics(spark, parent):
    """Yield a list populated on exit with each task's metrics from the event log."""
    metrics = []
    with logged_events(spark, parent) as events:
        yield metrics
    metrics += [event["Task Metrics"] for event in events if "Task Metrics" in event]


@contextmanager
def executed_plans(spark, parent):
    """Yield a list populated on exit with the physical plan of each action run in the block."""
    plans = []
    with logged_events(spark, parent) as events:
        yield plans
    plans += [
        event["physicalPlanDescription"]
        for event in events
        if event["Event"].endswith("SQLExecutionStart")
    ]


@contextmanager
def logged_events(spark, parent):
    """Yield a list populated on exit with the Spark events logged during the block."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    events = []
    log_dir = parent / f"events-{uuid.uuid4().hex}"
    log_dir.mkdir()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield events
        sc.listenerBus().waitUntilEmpty(120_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open() as lines:
        events += map(json.loads, lines)

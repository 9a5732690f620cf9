"""Collect shuffle metrics from Spark's event log."""

import json
from contextlib import contextmanager
from types import SimpleNamespace

import pytest


@pytest.fixture
def shuffles(spark, settings, tmp_path_factory):
    """Provide a context manager that populates shuffle metrics on exit.

    ``rows`` and ``bytes`` are shuffle write totals; ``task_rows`` is the maximum number of
    shuffle records read by a single task.
    """
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    log_conf = context.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")

    @contextmanager
    def measure_shuffles():
        log_dir = tmp_path_factory.mktemp("events")
        metrics = SimpleNamespace()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            log_conf,
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty(60_000)
        context.addSparkListener(listener)
        try:
            yield metrics
            context.listenerBus().waitUntilEmpty(60_000)
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        with (log_dir / "log").open() as lines:
            tasks = [
                task for line in lines if (task := json.loads(line).get("Task Metrics"))
            ]
        writes = [task["Shuffle Write Metrics"] for task in tasks]
        metrics.rows = sum(write["Shuffle Records Written"] for write in writes)
        metrics.bytes = sum(write["Shuffle Bytes Written"] for write in writes)
        metrics.task_rows = max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
        )

    return measure_shuffles

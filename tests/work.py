"""Collect Spark task metrics from an event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield metric totals for the tasks run in the block. The counter is populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    totals = Counter()
    try:
        yield totals
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "work").read_text().split("\n"):
        if "SparkListenerTaskEnd" in line and (
            metrics := json.loads(line).get("Task Metrics")
        ):
            totals.update(
                tasks=1,
                rows_read=metrics["Input Metrics"]["Records Read"],
                rows_shuffled=metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ],
                bytes_shuffled=metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ],
                bytes_written=metrics["Output Metrics"]["Bytes Written"],
                bytes_collected=metrics["Result Size"],
            )

"""Helpers for reading executed plans and metrics from the Spark event log."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class EventLog:
    """Spark event log for a recorded interval, including the plans upstream of checkpoints."""

    file: Path

    def operators(self) -> set[str]:
        """Return the names of all operators in the logged plans."""
        with self.file.open() as lines:
            return {
                name
                for line in lines
                for name in re.findall(r'"nodeName":"(\w+)', line)
            }

    def described(self, prefix: str) -> list[str]:
        """Return the description of each operator whose name starts with ``prefix``."""
        matches = (
            node for node in self._nodes() if node["nodeName"].startswith(prefix)
        )
        return [node["simpleString"] for node in matches]

    def rows_scanned(self, path: str) -> int:
        """Return the total output row count of scans whose location contains ``path``."""
        metric_ids = {
            metric["accumulatorId"]
            for node in self._nodes()
            if path in node["metadata"].get("Location", "")
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        }
        tasks = (
            event
            for event in self._events()
            if event["Event"] == "SparkListenerTaskEnd"
        )
        updates = (
            update for task in tasks for update in task["Task Info"]["Accumulables"]
        )
        return sum(
            int(update["Update"]) for update in updates if update["ID"] in metric_ids
        )

    def broadcast_bytes(self) -> list[int]:
        """Return the in-memory size of each broadcast table, in bytes."""
        metric_ids = {
            metric["accumulatorId"]
            for node in self._nodes()
            if node["nodeName"] == "BroadcastExchange"
            for metric in node["metrics"]
            if metric["name"] == "data size"
        }
        events = (
            event for event in self._events() if event["Event"].endswith("AccumUpdates")
        )
        return [
            size
            for event in events
            for metric_id, size in event["accumUpdates"]
            if metric_id in metric_ids
        ]

    def _events(self) -> Iterator[dict]:
        with self.file.open() as lines:
            yield from map(json.loads, lines)

    def _nodes(self) -> Iterator[dict]:
        stack = [
            event["sparkPlanInfo"]
            for event in self._events()
            if "sparkPlanInfo" in event
        ]
        while stack:
            yield (node := stack.pop())
            stack += node["children"]


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[EventLog]:
    """Record Spark events in a new ``folder``. The log is complete once the context exits."""
    folder.mkdir()
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield EventLog(folder / "events")
    finally:
        context.listenerBus().waitUntilEmpty(120_000)
        context.removeSparkListener(listener)
        listener.stop()

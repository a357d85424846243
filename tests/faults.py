"""Fault injection helpers for running jobs."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from tillhouse.sources import files


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopped_at_publication(published: bool) -> Iterator[None]:
    """Simulate a crash once all data is written: just before publishing the manifest, or just after if `published`."""
    original_create_text = files.create_text

    def simulate_crash(*args: object) -> None:
        if published:
            original_create_text(*args)
        raise SimulatedCrash

    with patch.object(files, "create_text", simulate_crash):
        yield


@contextmanager
def losing_shuffle_output(
    spark: SparkSession, initial_delay_seconds: float = 0.3
) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output at exponentially increasing intervals."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event = threading.Event()
    executor_id = spark.conf.get("spark.executor.id")

    def drop_shuffle_output() -> None:
        delay = initial_delay_seconds
        while not stop_event.wait(delay):
            tracker.removeOutputsOnExecutor(executor_id)
            delay *= 1.15

    fault_thread = threading.Thread(target=drop_shuffle_output)
    fault_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_thread.join()

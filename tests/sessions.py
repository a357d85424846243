"""Test helpers for temporarily overriding Spark session config and inspecting query plans."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def explain_plan(df: DataFrame) -> str:
    """Return the formatted `explain` output without capturing stdout, which is shared across threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def written_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the query plan of every DataFrame written by any thread while the context is active."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_write = dataframe_cls.write

    def capture_write(df: DataFrame):
        plans.append(explain_plan(df))
        return original_write.fget(df)

    with patch.object(dataframe_cls, "write", property(capture_write)):
        yield plans

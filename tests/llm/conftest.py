"""Fixtures for the corpus operators."""

import pytest


@pytest.fixture
def no_python_workers(monkeypatch) -> None:
    """Fail on any Python UDF or RDD transformation, including in steps materialized before the final plan."""

    def fail_on_call(*args, **kwargs) -> None:
        raise AssertionError(
            "Only built-in SQL functions may run on the executors here"
        )

    monkeypatch.setattr("pyspark.sql.udf.UserDefinedFunction.__init__", fail_on_call)
    monkeypatch.setattr("pyspark.core.rdd.PipelinedRDD.__init__", fail_on_call)

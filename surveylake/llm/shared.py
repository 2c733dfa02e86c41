"""Objects that every task uses: trained models, indexes and tables."""

from __future__ import annotations

from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class Shared:
    """A broadcast object that executors can read without having this package installed.

    Each Python worker unpacks it once and keeps it, with whatever it has learned, for later tasks.
    """

    def __init__(self, spark: SparkSession, value: Any):
        self._content = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    @property
    def value(self) -> Any:
        content = self._content.value
        if "value" not in content:
            content["value"] = cloudpickle.loads(content.pop("pickled"))
        return content["value"]

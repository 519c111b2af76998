"""Broadcast an object so that each worker process loads it only once."""

import pickle
from dataclasses import dataclass
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


@dataclass
class _CloudpickleWrapper:
    value: Any

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size together with its code, using cloudpickle.

    Each worker keeps its copy, including any cache in it, for the life of the process. A plain
    broadcast would pickle the class by reference, and executors may not have it installed.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))

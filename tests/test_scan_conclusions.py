"""Test that large partial sums are reduced on the executors rather than collected to the driver."""

import numpy as np
from pyspark import TaskContext

from foresift.operators.arrays import RepeatedScan


def test_large_aggregate_is_finalized_on_executor(spark):
    result = RepeatedScan(spark.range(0, 100, 1, 5), fan_in=3).conclude(
        lambda batch: batch["id"].to_numpy().sum(),
        (2**18,),
        lambda total: (set(total), TaskContext.get() is not None),
    )
    assert result == ({4950}, True)

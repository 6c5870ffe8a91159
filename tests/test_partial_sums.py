import numpy as np

from shortlist.operators.partitions import sum_partitions
from tests.stages import stages_run


def test_large_partial_sums_are_merged_before_collecting_to_driver(spark):
    zero = np.zeros(100_000)

    def make_partial_sum(batches):
        return np.random.default_rng(0).random(100_000) * sum(map(len, batches))

    with stages_run(spark) as stages:
        total = sum_partitions(
            spark.range(0, 24, numPartitions=12), make_partial_sum, zero
        )
    assert np.allclose(total, 24 * np.random.default_rng(0).random(100_000))
    assert sum(stage.resultSize() for stage in stages) < 2 * zero.nbytes

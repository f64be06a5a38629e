from __future__ import annotations

from leadflow.llm.sampling import bounded_sample
from tests.support import collect_sorted_rows


def test_sample_has_requested_size_and_does_not_depend_on_partitioning(spark):
    def collect_sample(df, size):
        return collect_sorted_rows(bounded_sample(df, ["id"], size, seed=1))

    small_sample = collect_sample(spark.range(100_000, numPartitions=1), 50)
    assert len(small_sample) == 50 and small_sample == collect_sample(
        spark.range(100_000, numPartitions=7), 50
    )
    assert set(small_sample) < set(collect_sample(spark.range(100_000), 500))
    assert collect_sample(spark.range(3).union(spark.range(3)), 50) == [
        (0,),
        (1,),
        (2,),
    ]

import datetime as dt
import os
import tempfile


def test_sized_conf_scales_with_the_input():
    from citepulse.config import GIB, sized_conf

    small = sized_conf(GIB, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    large = sized_conf(100 * 1024 * GIB, total_cores=8000)
    # 5% of 100 TiB at 128 MiB per partition: 40,960, between 2 and 16 waves of 8,000 cores.
    assert int(large["spark.sql.shuffle.partitions"]) == 40_960
    assert sized_conf(100 * 1024 * GIB, total_cores=1000)["spark.sql.shuffle.partitions"] == "16000"
    assert large["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == large["spark.sql.shuffle.partitions"]


def test_sized_conf_rejects_impossible_inputs():
    import pytest

    from citepulse.config import sized_conf

    for kwargs in ({"input_bytes": -1, "total_cores": 8}, {"input_bytes": 1, "total_cores": 0},
                   {"input_bytes": 1, "total_cores": 8, "shuffle_fraction": 0}):
        with pytest.raises(ValueError):
            sized_conf(**kwargs)

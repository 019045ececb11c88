"""Session settings and the shared work folder.

Jobs that must materialise intermediate results (snapshots, stage files,
merge states, streaming checkpoints) write below the folder named by the
session's ``spark.checkpoint.dir``.  On a cluster that folder must be shared
storage; the library never falls back to a machine-local folder there.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that the jobs are designed for: adaptive execution re-plans joins
# at run time (broadcast when a side turns out small, split skewed partitions)
# and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}

CHECKPOINT_CONF = "spark.checkpoint.dir"

GIB = 1 << 30
MIB = 1 << 20


def sized_conf(input_bytes: int, total_cores: int, split_bytes: int = 256 * MIB,
               shuffle_partition_bytes: int = 128 * MIB, shuffle_fraction: float = 0.05) -> dict[str, str]:
    """Partition settings for an input of ``input_bytes`` on ``total_cores`` cores.

    Scans are split at ``split_bytes`` of compressed Parquet; nested citation
    records grow several times when decoded, so splits stay well below
    executor memory per core.  The jobs prune columns, parse answers into a
    few integers and combine map-side before each shuffle, so a shuffle moves
    about ``shuffle_fraction`` of the input.  The initial shuffle partition
    count lets that pass at ``shuffle_partition_bytes`` each, kept between two
    and sixteen waves of the cluster's cores (more would multiply the shuffle
    blocks for no gain).  Adaptive execution then coalesces partitions to the
    advisory size from the real shuffle sizes and splits skewed partitions
    over four times that size.
    """
    if input_bytes < 0 or total_cores < 1 or not 0 < shuffle_fraction <= 1:
        raise ValueError("need input_bytes >= 0, total_cores >= 1 and 0 < shuffle_fraction <= 1")
    wanted = -(-int(input_bytes * shuffle_fraction) // shuffle_partition_bytes)
    initial = min(max(wanted, 2 * total_cores), 16 * total_cores)
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(shuffle_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * shuffle_partition_bytes),
    }


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only a local-mode session
    without that setting gets a fresh folder of its own, which is then also
    registered as the checkpoint directory.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; "
                "jobs write intermediate tables below it"
            )
        root = tempfile.mkdtemp(prefix="citepulse-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the work root (not created yet)."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")

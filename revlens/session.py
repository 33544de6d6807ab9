"""Session settings for running the jobs on a large cluster.

The jobs never create or configure a session themselves; these are the settings they are
designed around, for a deployment to apply when it builds its session:

* adaptive execution coalesces small shuffle partitions and splits skewed ones, which is
  what keeps the hot business and the hot user from becoming one oversized task in the
  sort-merge joins;
* scan splits and the advisory shuffle partition size are sized so a task holds a few
  hundred megabytes; the initial shuffle partition count is set high and coalesced at run
  time;
* the automatic broadcast threshold stays moderate: the jobs mark their bounded lookups
  for broadcast explicitly;
* the RocksDB state store keeps streaming state (one entry per review id for
  deduplication) on local disk instead of the executor heap.
"""

from __future__ import annotations

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def cluster_conf(shuffle_partitions: int = 20_000) -> dict[str, str]:
    """Settings for a large cluster; ``shuffle_partitions`` is the pre-coalescing count."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    }


def apply(builder, conf: dict[str, str] | None = None):
    """Apply ``conf`` (default ``cluster_conf()``) to a ``SparkSession.Builder``."""
    for key, value in (conf or cluster_conf()).items():
        builder = builder.config(key, value)
    return builder

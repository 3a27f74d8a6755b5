"""Session settings. Except for the quarantine directory, they only affect execution strategy."""

from __future__ import annotations

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.wardtally.broadcastBytes"
HOT_GROUP_ROWS = "spark.wardtally.hotGroupRows"
QUARANTINE_DIR = "spark.wardtally.quarantineDir"
ROW_GROUP_BYTES = "parquet.block.size"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 << 20)))


def hot_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a skewed group is split across tasks."""
    return int(spark.conf.get(HOT_GROUP_ROWS, "200000"))


def quarantine_dir(spark: SparkSession) -> str | None:
    """Return the quarantine directory for invalid CSV records. If unset, they fail the job."""
    return spark.conf.get(QUARANTINE_DIR, None)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def cores(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def auto_broadcast_bytes(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes, whatever unit it was given in."""
    return spark._jconf.autoBroadcastJoinThreshold()


def max_split_bytes(spark: SparkSession) -> int:
    """``spark.sql.files.maxPartitionBytes`` in bytes, whatever unit it was given in."""
    return spark._jconf.filesMaxPartitionBytes()


def row_group_bytes(spark: SparkSession) -> int:
    """Return the Parquet row group size: the bytes a task buffers before flushing."""
    return spark._jsc.hadoopConfiguration().getLong(ROW_GROUP_BYTES, 128 << 20)

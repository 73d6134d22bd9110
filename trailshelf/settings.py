"""Session settings used by the library. They tune execution and never affect results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer setting in the session configuration."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if it is unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a dictionary or model table to broadcast; larger tables use a shuffle join.
BROADCAST_LIMIT = Setting("spark.trailshelf.broadcastLimitBytes", 256 * 1024 * 1024)
# Rows per salt bucket when salting a skewed join key.
ROWS_PER_SALT = Setting("spark.trailshelf.rowsPerSalt", 20_000)
# Input bytes, measured on disk, per scoring task.
SCORING_BYTES_PER_TASK = Setting(
    "spark.trailshelf.scoringBytesPerTask", 4 * 1024 * 1024
)
# Spark's built-in shuffle partition count.
SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

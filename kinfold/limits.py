"""Size thresholds at which operators switch strategy. They affect speed and memory, never results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer threshold that can be overridden in the Spark session config."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        return self.in_session(df.sparkSession)

    def in_session(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# A table is broadcast only if its measured size is at most this; otherwise it is shuffled.
BROADCAST_BYTES = Limit("spark.kinfold.broadcastBytes", 32 * 2**20)

# In a shuffled lookup, a key with more rows than this is treated as skewed and split across several tasks.
HOT_KEY_ROWS = Limit("spark.kinfold.hotKeyRows", 500_000)

# Side length of a square tile, which is one unit of work. A block is oversized if it has more pairs than one tile.
TILE_SIZE = Limit("spark.kinfold.tileSide", 256)

# A cluster with at most this many links is processed in a single task; larger ones use distributed joins.
SMALL_CLUSTER_LINKS = Limit("spark.kinfold.smallClusterLinks", 500_000)

# When a stored table has more folders than this, the small ones are compacted.
MAX_FOLDERS = Limit("spark.kinfold.mostFolders", 32)

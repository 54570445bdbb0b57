"""Size thresholds, set through Spark config, that control partitioning. They affect results only through rounding.

The exception is the ALS block size: the MLlib solver, when selected, initializes its random factors per block.
"""

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Join keys with at most this many rows are never salted.
HOT_KEY_ROWS = Setting("spark.tasteweave.hotKeyRows", 20_000)
# Rows per side of a block in a many-to-many join; also the length of a rater list.
BLOCK_ROWS = Setting("spark.tasteweave.blockRows", 512)
# Cluster detection is only worth its cost for matrices with more cells than this.
CLUSTER_CELLS = Setting("spark.tasteweave.circleCells", 500_000)
# Number of a user's most popular items that define their class when votes are aggregated by user class.
CLASS_ITEMS = Setting("spark.tasteweave.classItems", 4)
# Maximum size, in 64-bit words, of a Bloom filter broadcast to drop rows before a shuffle.
BLOOM_FILTER_WORDS = Setting("spark.tasteweave.screenWords", 1 << 20)
# Target number of ratings held in memory per MLlib ALS block.
ALS_BLOCK_ROWS = Setting("spark.tasteweave.alsBlockRows", 5_000_000)

_MIN_ROWS_PER_TASK = 25_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions for a full-size shuffle on this cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_task_count(
    spark: SparkSession, n_rows: float, rows_per_task: int = 500_000
) -> int:
    """Return the number of tasks for a stage that will produce about `n_rows` rows.

    Adaptive execution sizes a stage by its input, which leaves too few tasks for stages with high fan-out.
    """
    usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / _MIN_ROWS_PER_TASK)
    )
    return max(
        2,
        usable_cores,
        min(8 * get_shuffle_partitions(spark), math.ceil(n_rows / rows_per_task)),
    )

"""Intermediate tables in the folder that the cluster shares.

Writing an intermediate result as Parquet cuts its lineage: a lost executor
costs a re-read instead of a recomputation, and several readers share one
computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.session import fresh_state_path


class Scratch:
    """Tables of one run, under a fresh folder of ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = fresh_state_path(spark, name)
        self._saved = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return a DataFrame that reads it back."""
        self._saved += 1
        path = f"{self.folder}/{self._saved}"
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        saved._scratch_path = path
        return saved

    def drop(self, saved: DataFrame) -> None:
        """Delete a table that this run wrote and that nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(saved._scratch_path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


#: A side of a join is broadcast when it holds at most this many rows of
#: identifiers and positions (some tens of bytes each).
BROADCAST_ROWS = 500_000


def broadcast_if_small(small: DataFrame, large: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join ``large`` with the saved table ``small``, whose rows must be short.

    Up to ``BROADCAST_ROWS`` counted rows are broadcast, so long texts stay
    where they are; with more, Spark shuffles both sides.
    """
    if small.count() <= BROADCAST_ROWS:
        small = F.broadcast(small)
    return large.join(small, on, how)

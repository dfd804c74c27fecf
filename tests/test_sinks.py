"""Written tables read back whole, also where one directory holds most rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from meterlens.sources.tables import parquet_sink


def test_a_dominant_date_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(200_000).select("id", F.when(F.col("id") % 100 == 0, "small").otherwise("large").alias("date"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "1m")
    try:
        for _ in range(2):  # a second run replaces the first
            parquet_sink(rows, str(tmp_path / "out"), by=("date",))
    finally:
        spark.conf.set(key, before)
    assert len(list((tmp_path / "out" / "date=large").glob("*.parquet"))) > 1
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == 200_000 and back.where("date = 'small'").count() == 2000

"""Every stage of the corpus pipeline on the smallest tables."""

import corpus_pipeline


def test_stages(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    counts = [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf0001).write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        counts.append(docs.count())
        assert i == 4 or docs.columns == corpus_pipeline.COLUMNS
    assert counts[0] > counts[1] >= counts[2] >= counts[3] > 0 and counts[5] > 0


def test_stages_keep_odd_rows_in_shape(spark, sf0001, tmp_path):
    """Nulls, repeated rows, very long white space and no rows at all."""
    schema = spark.read.parquet(f"{sf0001}/documents.parquet").select(corpus_pipeline.COLUMNS).schema
    good = spark.read.parquet(f"{sf0001}/documents.parquet").select(corpus_pipeline.COLUMNS).limit(30).collect()
    odd = [(9001, None, None, None, None), (9002, "", "en", "a", 0), (9003, "x" + " " * 1_000_000 + "y", "en", "a", 1), (9004, "one", None, None, 3)]
    for name, rows in (("odd", [*good, *good[:5], *odd, *odd]), ("none", [])):
        docs = spark.createDataFrame(rows, schema)
        for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, docs, sf0001).write.parquet(str(tmp_path / f"{name}{i}"))
            docs = spark.read.parquet(str(tmp_path / f"{name}{i}"))
            assert i == 4 or docs.columns == corpus_pipeline.COLUMNS
        assert (docs.count() > 0) == bool(rows)

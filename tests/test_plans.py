"""Physical plans: no Python in the hot path, no Cartesian products, and
column pruning and filter pushdown reach the Parquet scan."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from meterlens.plans import queries as q

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

# The dashboard materialises its input when built; it is checked elsewhere.
NAMES = [
    n
    for n, f in inspect.getmembers(q, inspect.isfunction)
    if f.__module__ == q.__name__ and not n.startswith("_") and n not in {"dashboard_tables", "load_profile_clusters"}
]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", NAMES)
def test_no_python_or_cartesian(spark, sf0001, name):
    text = plan(getattr(q, name)(spark, sf0001))
    for bad in FORBIDDEN:
        assert bad not in text, f"{name} plans {bad}"


def test_energy_filter_reaches_the_scan(spark, sf0001):
    from pyspark.sql import functions as F

    from meterlens.operators import cleaning
    from meterlens.sources.tables import Tables

    rows = cleaning.clean_reading_rows(Tables(spark, sf0001).readings)
    text = plan(rows.where(F.col("type_energie") == "gaz"))
    assert "PushedFilters: [IsNotNull(type_energie), EqualTo(type_energie,gaz)" in text


def test_cleaning_has_one_shuffle_before_the_join(spark, sf0001):
    text = plan(q.clean_readings(spark, sf0001))
    assert "hashpartitioning(batiment_id" in text
    assert "Window" in text


def test_raw_texts_are_parsed_once(spark, sf0001):
    assert "Generate" in plan(q.reading_anomalies(spark, sf0001))


def test_weather_meets_readings_where_they_were_cleaned(spark, sf0001):
    assert "ShuffledHashJoin" in plan(q.tariff_change_impact(spark, sf0001))


def test_group_indicators_move_no_readings(spark, sf0001):
    assert "hashpartitioning" not in plan(q.enrich_readings(spark, sf0001))


def test_stuck_meters_read_the_table_once(spark, sf0001):
    assert plan(q.stuck_meters(spark, sf0001)).count("Location: ") == 1


def test_missing_hours_find_both_neighbours_in_one_order(spark, sf0001):
    assert "DESC" not in plan(q.complete_hourly_readings(spark, sf0001))


def test_clean_values_are_not_sorted(spark, sf0001):
    assert "Sort" not in plan(q.daily_rollup(spark, sf0001))


def test_larger_tables_are_shared_by_more_tasks(spark, sf0001, tmp_path):
    from meterlens.sources.tables import PARTS_PER_SCAN, Tables

    small = Tables(spark, sf0001)
    assert small.reading_parts is None
    for name in ("batiments", "consommations_raw"):
        spark.read.parquet(small.path(name)).repartition(12).write.parquet(str(tmp_path / f"{name}.parquet"))
    parts = Tables(spark, str(tmp_path)).reading_parts
    assert parts >= 2 * PARTS_PER_SCAN
    text = plan(q.complete_hourly_readings(spark, str(tmp_path)))
    assert text.count(f", {parts}), REPARTITION_BY_NUM") == 2


def test_store_moves_a_batch_once(spark, sf0001):
    from pyspark.sql import functions as F

    from meterlens.sources.tables import Tables
    from meterlens.streaming.store import batch_candidates

    text = plan(batch_candidates(Tables(spark, sf0001).readings.withColumn("batch", F.lit("a"))).repartition("date"))
    assert text.count("hashpartitioning(") == 1

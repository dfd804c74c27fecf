"""Operators that aggregate before they compare, on rows with known answers."""

from __future__ import annotations

from meterlens.operators import kpis, stats

ROWS = "batiment_id string, type_energie string, type string, classe_energetique string, consommation_par_m2 double"


def test_type_mean_weighs_every_reading(spark):
    rows = spark.createDataFrame(
        [("A", "gaz", "ecole", "B", 1.0), ("A", "gaz", "ecole", "B", 1.0), ("A", "gaz", "ecole", "B", None),
         ("B", "gaz", "ecole", "C", 4.0), ("C", "eau", "ecole", "C", 9.0), ("X", "gaz", None, None, None)],
        ROWS,
    )
    got = {r["batiment_id"]: (r["par_m2_moyen"], r["moyenne_type"], r["ecart_pct"]) for r in kpis.category_deviation_table(rows).collect()}
    assert got == {"A": (1.0, 2.0, -50.0), "B": (4.0, 2.0, 100.0), "C": (9.0, 9.0, 0.0), "X": (None, None, None)}
    got = {(r["type_energie"], r["classe_energetique"]): (r["reel"], r["attendu"]) for r in kpis.actual_vs_expected(rows).collect()}
    assert got == {("gaz", "B"): (1.0, 2.0), ("gaz", "C"): (4.0, 2.0), ("eau", "C"): (9.0, 9.0), ("gaz", None): (None, None)}


def test_hour_weekday_matrix_has_every_hour(spark):
    rows = spark.sql("select 'gaz' type_energie, timestamp'2024-01-01 05:00:00' timestamp_parsed, 5 hour, 3.0D consommation_clean")
    for per_energy in (True, False):
        got = kpis.hour_weekday_matrix(rows, per_energy).orderBy("hour").collect()
        assert [r["hour"] for r in got] == list(range(24))
        assert [r["lundi"] for r in got] == [3.0 if h == 5 else None for h in range(24)]
        assert kpis.hour_weekday_matrix(rows.where("hour = 6"), per_energy).count() == 0


def test_correlations_aggregate_pairs_as_rows(spark):
    """However many variables there are, one aggregation has the columns of one pair."""
    rows = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, None, 5.0)], "a double, b double, c double")
    matrix = stats.correlation_matrix(rows, ["a", "b", "c"])
    assert matrix._jdf.queryExecution().optimizedPlan().toString().count("regr_sxy(") == 1
    got = {(r["variable1"], r["variable2"]): (r["correlation"], r["n"]) for r in matrix.collect()}
    assert len(got) == 9 and got["a", "b"] == got["b", "a"] == (1.0, 2)
    assert got["a", "a"] == (1.0, 3) and got["c", "c"] == (None, 3) and got["b", "c"] == (None, 2)
    nothing = stats.correlation_matrix(rows.where("a > 9"), ["a", "b"]).collect()
    assert [(r["correlation"], r["n"]) for r in nothing] == [(None, 0)] * 4

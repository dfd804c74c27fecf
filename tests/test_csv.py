"""CSV files written and read by others, and the jobs that use them."""

from __future__ import annotations

import csv
import datetime as dt
import os

from meterlens import schemas
from meterlens.plans import jobs
from meterlens.sources import tables as src

# Made-up texts as meters might send them.
TEXTS = ["12,5", 'err "x", y', "two\nlines", "dos\r\nlines", "", None, "  spaces ", '"', "\\", 'a\\"b', "é€", "null", "x" * 50_000]


def _rows():
    return [(f"B{i}", "2024-01-01 08:00:00", "gaz", text, "kWh", dt.datetime(2024, 1, 1, 9, 0, i, 123456)) for i, text in enumerate(TEXTS)]


def _write(path, rows, end="\n"):
    """Standard CSV; None is an empty field and an empty text is quoted."""
    with open(path, "w", newline="") as file:
        out = csv.writer(file, quoting=csv.QUOTE_NOTNULL, lineterminator=end)
        out.writerow(schemas.RAW_READINGS.names)
        out.writerows([*r[:5], f"{r[5]:%Y-%m-%d %H:%M:%S.%f}"] for r in rows)


def test_files_of_the_csv_module_read_back_unchanged(spark, tmp_path):
    _write(tmp_path / "a.csv", _rows())
    read = src.read_raw_readings(spark, str(tmp_path / "a.csv"))
    assert sorted(map(tuple, read.collect())) == sorted(_rows())
    _write(tmp_path / "b.csv", _rows(), "\r\n")
    read = src.csv_scan(spark, str(tmp_path / "b.csv"), schemas.RAW_READINGS_TEXT, line_end="\r\n")
    assert [r.consommation for r in read.collect()] == TEXTS


def test_export_is_standard_csv(spark, tmp_path):
    src.csv_sink(spark.createDataFrame(_rows(), schemas.RAW_READINGS).coalesce(1), str(tmp_path / "out"))
    (part,) = (tmp_path / "out").glob("*.csv")
    with open(part, newline="") as file:
        rows = list(csv.reader(file))
    assert rows[0] == schemas.RAW_READINGS.names
    assert [r[3] for r in rows[1:]] == [t or "" for t in TEXTS]
    back = src.csv_scan(spark, str(tmp_path / "out"), schemas.RAW_READINGS_TEXT)
    assert [r.consommation for r in back.collect()] == TEXTS


def test_intake_sets_malformed_records_aside(spark, tmp_path):
    (tmp_path / "in").mkdir()
    _write(tmp_path / "in" / "a.csv", _rows())
    bad = ["B1,t,gaz,1,5,kWh,2024-01-01 09:00:00.000000", "B2,t,gaz", '"B,3",t,gaz,"a\nb",kWh,yesterday']
    with open(tmp_path / "in" / "b.csv", "w", newline="") as file:
        file.write("\n".join([",".join(schemas.RAW_READINGS.names), *bad, "B4,,gaz,,kWh,2024-01-01 09:00:00.5"]))
    out, aside = str(tmp_path / "raw"), str(tmp_path / "aside")
    for _ in range(2):  # a second run replaces the first
        assert jobs.run_intake(spark, str(tmp_path / "in"), out, aside)["ecartes"] in (3, 4)
    kept = spark.read.parquet(out)
    assert kept.schema.names == schemas.RAW_READINGS.names
    assert {tuple(r) for r in kept.where("batiment_id <> 'B4' or timestamp is not null").collect()} == set(_rows())
    assert {r[0] for r in spark.read.parquet(aside).collect()} >= set(bad)
    assert src.csv_intake(spark, str(tmp_path / "in")).where("enregistrement is not null and batiment_id is not null").count() == 0


def test_jobs_end_to_end(spark, sf0001, tmp_path):
    tables, out = src.Tables(spark, sf0001), {name: str(tmp_path / name) for name in ("clean", "report", "rejected", "weather", "enriched", "csv")}
    paths = {name: tables.path(name) for name in ("consommations_raw", "batiments", "meteo_raw", "tarifs_energie")}
    funnel = {r.etape: r.nb_lignes for r in jobs.run_clean_readings(spark, paths["consommations_raw"], paths["batiments"], out["clean"], out["report"], out["rejected"]).collect()}
    assert spark.read.parquet(out["clean"]).count() == funnel["conservees"]
    counts = {r.motif: r["count"] for r in spark.read.parquet(out["rejected"]).groupBy("motif").count().collect()}
    assert counts == {step: n for step, n in funnel.items() if n and step not in ("entree", "conservees", "supprimees_total")}
    assert jobs.run_clean_weather(spark, paths["meteo_raw"], out["weather"]).count() > 0
    jobs.run_enrich(spark, out["clean"], out["weather"], paths["batiments"], paths["tarifs_energie"], out["enriched"], out["csv"])
    enriched = spark.read.parquet(out["enriched"])
    assert 0 < enriched.count() == src.csv_scan(spark, out["csv"]).count()
    assert all(df.count() > 0 for df in jobs.run_audit(spark, paths["consommations_raw"]).values())
    assert os.path.isdir(out["report"])

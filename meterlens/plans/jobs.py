"""Standalone batch jobs, run with ``spark-submit``.

    spark-submit --py-files meterlens.zip meterlens/plans/jobs.py clean-readings \\
        --readings RAW --buildings BUILDINGS --output CLEAN [--report REPORT]

or ``python -m meterlens clean-readings ...`` on a machine with PySpark.

Sub-commands:

* ``intake``          delivered CSV files -> the raw readings as Parquet, and
  malformed records in a table of their own; both counts are reported.
* ``clean-readings``  raw readings (declared all-text schema for CSV, typed
  Parquet otherwise) -> clean readings as Parquet partitioned by date and
  energy, replacing earlier output; the cleaning funnel is printed and
  optionally written, as are the rejected rows with their reasons.
  Rerunning on the same input gives the same tables.
* ``clean-weather``   raw weather -> clean weather Parquet, with the
  before/after report.
* ``enrich``          clean readings and weather, buildings and tariffs ->
  enriched Parquet, optionally a headered CSV export.  Tariff periods are
  checked first: overlapping periods of one energy stop the job.
* ``audit``           raw readings -> quality audit, column profile,
  per-energy statistics and the most measured buildings.

Inputs ending in ``.csv`` are read as headered CSV, anything else as Parquet.
The job never sets a master; ``spark-submit`` chooses the cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens import session as sess
from meterlens.operators import cleaning, enrich, quality, weather
from meterlens.sources import tables as src


def _show(title: str, df: DataFrame, n: int = 50) -> None:
    print(f"== {title}")
    for row in df.limit(n).collect():
        print("  " + ", ".join(f"{k}={v}" for k, v in row.asDict().items()))


def check_tariffs(tariffs: DataFrame) -> DataFrame:
    """Fail when two periods of one energy share a day; return the coverage
    report otherwise."""
    coverage = enrich.tariff_coverage(tariffs)
    bad = coverage.where(F.col("nb_chevauchements") > 0).select("type_energie").collect()
    if bad:
        raise ValueError("overlapping tariff periods for: " + ", ".join(r["type_energie"] for r in bad))
    return coverage


def run_intake(spark: SparkSession, files: str, output: str, quarantine: str) -> dict[str, int]:
    """Load delivered files; returns how many records were accepted and set aside."""
    records = src.csv_intake(spark, files).persist(StorageLevel.DISK_ONLY)
    malformed = F.col("enregistrement").isNotNull()
    src.parquet_sink(records.where(~malformed).drop("enregistrement"), output, by=())
    src.parquet_sink(records.where(malformed).select("enregistrement"), quarantine, by=())
    records.unpersist()
    return {"acceptes": spark.read.parquet(output).count(), "ecartes": spark.read.parquet(quarantine).count()}


def run_clean_readings(
    spark: SparkSession, readings: str, buildings: str, output: str, report: str | None = None, rejected: str | None = None
) -> DataFrame:
    raw = src.read_raw_readings(spark, readings)
    clean = cleaning.clean_readings(raw, src.read_buildings(spark, buildings))
    src.parquet_sink(clean, output, by=("date", "type_energie"))
    if rejected:
        src.parquet_sink(cleaning.rejected_readings(raw), rejected, by=("motif",))
    funnel = quality.cleaning_report(raw)
    if report:
        funnel.coalesce(1).write.mode("overwrite").option("header", True).csv(report)
    return funnel


def run_clean_weather(spark: SparkSession, raw_weather: str, output: str, report: str | None = None) -> DataFrame:
    raw = src.read_raw_weather(spark, raw_weather)
    clean = weather.clean_weather(raw)
    src.parquet_sink(clean, output, by=())
    summary = weather.weather_report(raw, spark.read.parquet(output))
    if report:
        summary.coalesce(1).write.mode("overwrite").option("header", True).csv(report)
    return summary


def run_enrich(
    spark: SparkSession,
    clean_readings: str,
    clean_weather: str,
    buildings: str,
    tariffs: str,
    output: str,
    csv_output: str | None = None,
) -> None:
    t = src.read_tariffs(spark, tariffs)
    check_tariffs(t)
    rows = spark.read.parquet(clean_readings)
    enriched = enrich.enrich_readings(rows, spark.read.parquet(clean_weather), src.read_buildings(spark, buildings), t)
    src.parquet_sink(enriched, output, by=("year", "month"))
    if csv_output:
        src.csv_sink(spark.read.parquet(output), csv_output)


def run_audit(spark: SparkSession, readings: str) -> dict:
    raw = src.read_raw_readings(spark, readings)
    return {
        "quality_audit": quality.quality_audit(raw),
        "column_profile": quality.column_profile(raw),
        "energy_stats": quality.energy_stats(raw),
        "most_measured": quality.most_measured(raw),
    }


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="meterlens.plans.jobs")
    sub = p.add_subparsers(dest="job", required=True)
    i = sub.add_parser("intake")
    i.add_argument("--files", required=True, help="folder of delivered CSV files")
    i.add_argument("--output", required=True)
    i.add_argument("--quarantine", required=True)
    c = sub.add_parser("clean-readings")
    c.add_argument("--readings", required=True)
    c.add_argument("--buildings", required=True)
    c.add_argument("--output", required=True)
    c.add_argument("--report")
    c.add_argument("--rejected", help="where to write the rows that cleaning removes")
    w = sub.add_parser("clean-weather")
    w.add_argument("--weather", required=True)
    w.add_argument("--output", required=True)
    w.add_argument("--report")
    e = sub.add_parser("enrich")
    e.add_argument("--readings", required=True, help="clean readings (Parquet)")
    e.add_argument("--weather", required=True, help="clean weather (Parquet)")
    e.add_argument("--buildings", required=True)
    e.add_argument("--tariffs", required=True)
    e.add_argument("--output", required=True)
    e.add_argument("--csv")
    a = sub.add_parser("audit")
    a.add_argument("--readings", required=True)
    args = p.parse_args(argv)

    spark = sess.build_session(f"meterlens-{args.job}")
    if args.job == "intake":
        print("== intake", run_intake(spark, args.files, args.output, args.quarantine))
    elif args.job == "clean-readings":
        _show("cleaning report", run_clean_readings(spark, args.readings, args.buildings, args.output, args.report, args.rejected))
    elif args.job == "clean-weather":
        _show("weather report", run_clean_weather(spark, args.weather, args.output, args.report))
    elif args.job == "enrich":
        run_enrich(spark, args.readings, args.weather, args.buildings, args.tariffs, args.output, args.csv)
    elif args.job == "audit":
        for title, df in run_audit(spark, args.readings).items():
            _show(title, df)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Readers and writers of the metering tables."""

from meterlens.sources.tables import (
    Tables,
    csv_intake,
    csv_scan,
    csv_sink,
    parquet_scan,
    parquet_sink,
    read_buildings,
    read_raw_readings,
    read_raw_weather,
    read_tariffs,
)

__all__ = [
    "Tables",
    "csv_intake",
    "csv_scan",
    "csv_sink",
    "parquet_scan",
    "parquet_sink",
    "read_buildings",
    "read_raw_readings",
    "read_raw_weather",
    "read_tariffs",
]

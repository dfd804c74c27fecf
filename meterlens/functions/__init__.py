"""Column expressions shared by the operators."""

from meterlens.functions.parsing import (
    NUMBER_PATTERN,
    PLAIN_NUMBER_PATTERN,
    READING_TIMESTAMP_FORMATS,
    WEATHER_TIMESTAMP_FORMATS,
    parse_number,
    parse_timestamp,
    timestamp_format_label,
)

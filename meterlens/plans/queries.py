"""Named queries over a folder of tables.

Each function takes a session and a folder holding ``consommations_raw``,
``batiments``, ``meteo_raw`` and ``tarifs_energie`` (one Parquet each) and
returns a lazy DataFrame; nothing is collected.  They compose the operators
the way a scheduled job would, from the raw tables up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens import session as sess
from meterlens.operators import cleaning, dashboard, enrich, followup, forecast, inference, kpis, models, stats, timeseries, weather
from meterlens.sources.tables import Tables


def _tables(spark: SparkSession, base: str) -> Tables:
    sess.prepare(spark)
    return Tables(spark, base)


def _rows(spark, base):
    """Times and values of clean readings, for rollups that read no more."""
    t = _tables(spark, base)
    return cleaning.clean_reading_values(t.readings, parts=t.reading_parts)


def _rows_by_commune(spark, base):
    """The same with the building's commune."""
    return enrich.attach_commune(_rows(spark, base), _tables(spark, base).buildings)


# --- cleaning and enrichment ---------------------------------------------


def clean_readings(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return cleaning.clean_readings(t.readings, t.buildings)


def clean_weather(spark: SparkSession, base: str) -> DataFrame:
    return weather.clean_weather(_tables(spark, base).weather)


def enrich_readings(spark: SparkSession, base: str) -> DataFrame:
    """Enriched readings.  The joined rows are kept once under the
    session's checkpoint folder before the group indicators are joined back."""
    return enrich.add_group_indicators(_rows_once(spark, base, texts=True), materialize=True)


def _rows_once(spark: SparkSession, base: str, energy: str | None = None, texts: bool = False) -> DataFrame:
    """Enriched rows without group indicators, for single-pass analyses.

    One energy can be chosen before enrichment, so that the filter reaches
    the Parquet scan of the raw readings.
    """
    t = _tables(spark, base)
    raw = t.readings if energy is None else t.readings.where(F.col("type_energie") == energy)
    return enrich.enrich_raw(raw, weather.clean_weather(t.weather), t.buildings, t.tariffs, texts, t.reading_parts)


def _rows_twice(spark: SparkSession, base: str, columns, energy: str | None = None) -> DataFrame:
    """The named columns of the enriched rows, materialised once for analyses
    that read them in several passes."""
    return sess.materialize(_rows_once(spark, base, energy).select(*columns))


# --- reports on raw readings ----------------------------------------------


# --- weather ---------------------------------------------------------------


def weather_report(spark: SparkSession, base: str) -> DataFrame:
    raw = _tables(spark, base).weather
    return weather.weather_report(raw, weather.clean_weather(raw))


def weather_fill_report(spark: SparkSession, base: str) -> DataFrame:
    return weather.weather_fill_report(_tables(spark, base).weather)


def weather_gap_report(spark: SparkSession, base: str) -> DataFrame:
    return weather.weather_gap_report(clean_weather(spark, base))


def weather_range_violations(spark: SparkSession, base: str) -> DataFrame:
    return weather.weather_range_violations(_tables(spark, base).weather)


def describe_weather(spark: SparkSession, base: str) -> DataFrame:
    return weather.describe_weather(clean_weather(spark, base))


def weather_column_profile(spark: SparkSession, base: str) -> DataFrame:
    return weather.weather_column_profile(_tables(spark, base).weather)


def weather_match_rate(spark: SparkSession, base: str) -> DataFrame:
    return enrich.weather_match_rate(_rows_by_commune(spark, base), clean_weather(spark, base))


def tariff_coverage(spark: SparkSession, base: str) -> DataFrame:
    return enrich.tariff_coverage(_tables(spark, base).tariffs)


# --- rollups of clean readings ---------------------------------------------


def commune_monthly(spark: SparkSession, base: str) -> DataFrame:
    return kpis.commune_monthly(_rows_by_commune(spark, base))


def approx_commune_monthly(spark: SparkSession, base: str) -> DataFrame:
    return kpis.commune_monthly(_rows_by_commune(spark, base), approx=True)


def hourly_rollup(spark: SparkSession, base: str) -> DataFrame:
    return kpis.hourly_rollup(_rows(spark, base))


def monthly_rollup(spark: SparkSession, base: str) -> DataFrame:
    return kpis.monthly_rollup(_rows(spark, base))


def daily_rollup(spark: SparkSession, base: str) -> DataFrame:
    return kpis.daily_rollup(_rows(spark, base))


def hourly_profile(spark: SparkSession, base: str) -> DataFrame:
    return kpis.hourly_profile(_rows(spark, base))


def commune_type_totals(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return kpis.commune_type_totals(_rows(spark, base), t.buildings)


def energy_intensity(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return kpis.energy_intensity(cleaning.clean_reading_rows(t.readings), t.buildings)


def peer_outliers(spark: SparkSession, base: str) -> DataFrame:
    return kpis.peer_outliers(energy_intensity(spark, base))


def top_commune_trends(spark: SparkSession, base: str) -> DataFrame:
    return kpis.top_commune_trends(commune_monthly(spark, base))


def reading_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return kpis.reading_anomalies(_rows(spark, base))


def yearly_change(spark: SparkSession, base: str) -> DataFrame:
    return kpis.yearly_change(_rows(spark, base))


def meter_gap_report(spark: SparkSession, base: str) -> DataFrame:
    from meterlens.operators.timeseries import hour_gaps

    return hour_gaps(_rows(spark, base), ["batiment_id", "type_energie"], "timestamp_parsed")


def inactive_buildings(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return kpis.inactive_buildings(_rows(spark, base), t.buildings)


def surface_vs_consumption(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return stats.surface_vs_consumption(_rows(spark, base), t.buildings)


def approx_box_stats(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    rows = enrich.join_buildings(_rows(spark, base), t.buildings, ("type",))
    return stats.approx_box_stats(rows)


def load_profile_clusters(spark: SparkSession, base: str) -> DataFrame:
    sess.checkpoint_dir(spark)
    return models.load_profile_clusters(_rows(spark, base))


# --- analyses of enriched readings -------------------------------------------


def building_costs(spark: SparkSession, base: str) -> DataFrame:
    return kpis.building_costs(_rows_once(spark, base))


def segment_stats(spark: SparkSession, base: str) -> DataFrame:
    return kpis.segment_stats(_rows_once(spark, base))


def rating_share(spark: SparkSession, base: str) -> DataFrame:
    return kpis.rating_share(_rows_once(spark, base))


def rating_mean(spark: SparkSession, base: str) -> DataFrame:
    return kpis.rating_mean(_rows_once(spark, base))


def rating_by_type(spark: SparkSession, base: str) -> DataFrame:
    return kpis.rating_by_type(_rows_once(spark, base))


def period_costs(spark: SparkSession, base: str) -> DataFrame:
    return kpis.period_costs(
        _rows_twice(spark, base, ["batiment_id", "year", "month", "date", "cout_instantane"])
    )


def performance_index(spark: SparkSession, base: str) -> DataFrame:
    return kpis.performance_index_table(_rows_once(spark, base))


def category_deviation(spark: SparkSession, base: str) -> DataFrame:
    return kpis.category_deviation_table(_rows_once(spark, base))


def actual_vs_expected(spark: SparkSession, base: str) -> DataFrame:
    return kpis.actual_vs_expected(_rows_once(spark, base))


def monthly_mean(spark: SparkSession, base: str) -> DataFrame:
    return kpis.monthly_mean(_rows_once(spark, base))


def monthly_total(spark: SparkSession, base: str) -> DataFrame:
    return kpis.monthly_total(_rows_once(spark, base))


def seasonal_profile(spark: SparkSession, base: str) -> DataFrame:
    return kpis.seasonal_profile(monthly_mean(spark, base))


def top_consumers(spark: SparkSession, base: str) -> DataFrame:
    return kpis.top_consumers(_rows_once(spark, base))


def bottom_consumers(spark: SparkSession, base: str) -> DataFrame:
    return kpis.bottom_consumers(_rows_once(spark, base))


def top_intensity(spark: SparkSession, base: str) -> DataFrame:
    return kpis.top_intensity(_rows_once(spark, base))


def hour_weekday_matrix(spark: SparkSession, base: str) -> DataFrame:
    return kpis.hour_weekday_matrix(_rows_once(spark, base))


def energy_pivot(spark: SparkSession, base: str) -> DataFrame:
    return kpis.energy_pivot(_rows_once(spark, base))


def box_stats(spark: SparkSession, base: str) -> DataFrame:
    return stats.box_stats(_rows_twice(spark, base, ["type_energie", "type", "consommation_clean"]))


def density_profile(spark: SparkSession, base: str) -> DataFrame:
    return stats.density_profile(_rows_twice(spark, base, ["type", "consommation_clean"], "electricite"))


def scatter_bins(spark: SparkSession, base: str) -> DataFrame:
    gas = _rows_twice(spark, base, ["type_energie", "temperature_c", "consommation_clean"], "gaz")
    return stats.scatter_bins(gas, "temperature_c").drop("type_energie")


def temperature_gas_fit(spark: SparkSession, base: str) -> DataFrame:
    return stats.temperature_gas_fit(_rows_once(spark, base, "gaz"))


def solar_electricity_fit(spark: SparkSession, base: str) -> DataFrame:
    return stats.solar_electricity_fit(_rows_once(spark, base, "electricite"))


def building_heating_fit(spark: SparkSession, base: str) -> DataFrame:
    return stats.temperature_gas_fit(_rows_once(spark, base, "gaz"), by=("batiment_id",))


def regression_band(spark: SparkSession, base: str) -> DataFrame:
    e = _rows_once(spark, base, "gaz")
    gas = e.where((F.col("type_energie") == "gaz") & F.col("temperature_c").isNotNull())
    return stats.regression_band(gas, "temperature_c")


def correlation_features(spark: SparkSession, base: str) -> DataFrame:
    return stats.correlation_features(_rows_once(spark, base))


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    return stats.correlation_matrix(correlation_features(spark, base))


def correlation_pairs(spark: SparkSession, base: str) -> DataFrame:
    return stats.correlation_pairs(correlation_matrix(spark, base))


def strong_correlations(spark: SparkSession, base: str) -> DataFrame:
    return stats.strong_correlations(correlation_pairs(spark, base))


def seasonal_energy_pairs(spark: SparkSession, base: str) -> DataFrame:
    return stats.seasonal_energy_pairs(correlation_features(spark, base))


def expected_consumption_model(spark: SparkSession, base: str) -> DataFrame:
    return models.expected_consumption_model(_rows_once(spark, base))


def weather_adjusted_anomalies(spark: SparkSession, base: str) -> DataFrame:
    read = ["batiment_id", "type_energie", "timestamp_parsed", "weekday", "hour", "temperature_c", "consommation_clean"]
    e = _rows_twice(spark, base, read)
    return models.weather_adjusted_anomalies(e, models.expected_consumption_model(e))


def dashboard_tables(spark: SparkSession, base: str) -> DataFrame:
    """Seven panels read the same enriched readings, so the columns they read
    are materialised once in the session's checkpoint folder, which also cuts
    the lineage each panel would otherwise replay."""
    return dashboard.dashboard_tables(_rows_twice(spark, base, dashboard.INPUT_COLUMNS))


# --- follow-up for energy managers -------------------------------------------


def building_baseload(spark: SparkSession, base: str) -> DataFrame:
    return followup.building_baseload(_rows(spark, base))


def degree_day_normalised(spark: SparkSession, base: str) -> DataFrame:
    return followup.degree_day_normalised(_rows_by_commune(spark, base), clean_weather(spark, base))


def cost_by_commune_month(spark: SparkSession, base: str) -> DataFrame:
    return followup.cost_by_commune_month(_rows_once(spark, base))


def tariff_change_impact(spark: SparkSession, base: str) -> DataFrame:
    return followup.tariff_change_impact(_rows_once(spark, base), _tables(spark, base).tariffs)


# --- pooled variants: all energies together, kWh and m3 mixed ---------------


def rating_share_pooled(spark: SparkSession, base: str) -> DataFrame:
    return kpis.rating_share(_rows_once(spark, base), per_energy=False)


def rating_mean_pooled(spark: SparkSession, base: str) -> DataFrame:
    return kpis.rating_mean(_rows_once(spark, base), per_energy=False)


def top_consumers_pooled(spark: SparkSession, base: str) -> DataFrame:
    return kpis.top_consumers(_rows_once(spark, base), per_energy=False)


def bottom_consumers_pooled(spark: SparkSession, base: str) -> DataFrame:
    return kpis.bottom_consumers(_rows_once(spark, base), per_energy=False)


def top_intensity_pooled(spark: SparkSession, base: str) -> DataFrame:
    return kpis.top_intensity(_rows_once(spark, base), per_energy=False)


def hour_weekday_matrix_pooled(spark: SparkSession, base: str) -> DataFrame:
    return kpis.hour_weekday_matrix(_rows_once(spark, base), per_energy=False)


# --- repaired series, forecasts and changes --------------------------------


def rejected_readings(spark: SparkSession, base: str) -> DataFrame:
    """Every raw reading that cleaning removes, with the reason."""
    return cleaning.rejected_readings(_tables(spark, base).readings)


def _registered(spark: SparkSession, base: str) -> DataFrame:
    """Clean readings of the buildings in the register."""
    return _rows(spark, base).join(_tables(spark, base).buildings.select("batiment_id"), "batiment_id", "left_semi")


def complete_hourly_readings(spark: SparkSession, base: str) -> DataFrame:
    """Hourly consumption of every building without gaps, estimates marked."""
    return timeseries.complete_hours(_registered(spark, base), parts=_tables(spark, base).reading_parts)


def stuck_meters(spark: SparkSession, base: str) -> DataFrame:
    """Periods of two hours or more in which a meter repeats one value."""
    return timeseries.stuck_runs(_rows(spark, base))


def consumption_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Daily consumption of every building in January 2025."""
    return forecast.forecast_month(kpis.daily_rollup(_registered(spark, base)), dt.date(2025, 1, 1))


def consumption_shifts(spark: SparkSession, base: str) -> DataFrame:
    """The date on which each building's consumption changed level most."""
    read = ["batiment_id", "type_energie", "timestamp_parsed", "weekday", "hour", "temperature_c", "consommation_clean"]
    e = _rows_twice(spark, base, read)
    return models.consumption_shifts(models.model_residuals(e, models.expected_consumption_model(e)))


def weather_adjusted_savings(spark: SparkSession, base: str) -> DataFrame:
    """Energy and money saved in 2024 against the behaviour of 2023."""
    read = ["batiment_id", "type_energie", "year", "weekday", "hour", "temperature_c", "consommation_clean", "tarif_unitaire"]
    return models.weather_adjusted_savings(_rows_twice(spark, base, read))


def corrective_actions(spark: SparkSession, base: str) -> DataFrame:
    """Ranked work list: silent meters, outsized buildings, unexplained readings."""
    read = ["batiment_id", "type_energie", "timestamp_parsed", "weekday", "hour", "temperature_c", "consommation_clean", "cout_instantane"]
    e = _rows_twice(spark, base, read)
    unexplained = models.weather_adjusted_anomalies(e, models.expected_consumption_model(e))
    t = _tables(spark, base)
    # Silent meters and peers only need yearly sums, which are few and read several times.
    years = cleaning.clean_reading_rows(t.readings).groupBy("batiment_id", "type_energie", "unite", "year")
    sums = sess.materialize(years.agg(F.sum("consommation_clean").alias("consommation_clean")))
    outsized = kpis.peer_outliers(kpis.energy_intensity(sums, t.buildings))
    return followup.corrective_actions(t.buildings, kpis.inactive_buildings(sums, t.buildings), outsized, unexplained, kpis.building_costs(e))


def weather_response_lag(spark: SparkSession, base: str) -> DataFrame:
    """How many hours each building's gas use trails the temperature."""
    return inference.weather_response_lag(_rows_by_commune(spark, base), clean_weather(spark, base))


def significant_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Which correlations of energies and weather are more than chance."""
    sess.checkpoint_dir(spark)
    features = correlation_features(spark, base).select("timestamp", *stats.CORRELATION_VARIABLES[:8]).checkpoint(eager=True)
    return inference.significant_correlations(features, stats.correlation_matrix(features, stats.CORRELATION_VARIABLES[:8]))


def gas_band_bootstrap(spark: SparkSession, base: str) -> DataFrame:
    """The gas-temperature line with a 95% band by resampling."""
    gas = _rows_twice(spark, base, ["batiment_id", "timestamp_parsed", "temperature_c", "consommation_clean"], "gaz")
    gas = gas.where(F.col("temperature_c").isNotNull())
    line = stats.regression_band(gas, "temperature_c").select("point", "x", "ajuste")
    return inference.bootstrap_band(gas, line, "temperature_c", "consommation_clean", ["batiment_id", "timestamp_parsed"])

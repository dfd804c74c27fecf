"""Reference SQL (DuckDB dialect) that states what some queries return.

Each constant is a complete query over the raw tables registered as views
``consommations_raw``, ``batiments``, ``meteo_raw`` and ``tarifs_energie``.
The test suite runs them in DuckDB and compares with the Spark results.
They are written for clarity, not speed.
"""

def _mean2(col: str) -> str:
    """Mean rounded half away from zero to 2 decimals, in exact integer
    arithmetic on units of 1e-8 (DuckDB averages decimals as doubles)."""
    units = f"CAST(round({col} * 100000000) AS HUGEINT)"
    total = f"sum({units})"
    n = f"count({col})"
    return f"(CAST(sign({total}) * ((abs({total}) + {n} * 500000) // ({n} * 1000000)) AS DOUBLE) / 100)"


# Raw readings with parsed time and value; the time formats are tried in
# order and a value must pass the number guard after ',' becomes '.'.
_PARSED_READINGS = r"""
SELECT *,
  coalesce(
    try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'),
    try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S'),
    try_strptime("timestamp", '%d/%m/%Y %H:%M'),
    try_strptime("timestamp", '%m/%d/%Y %H:%M:%S'),
    try_strptime("timestamp", '%d/%m/%Y %H:%M:%S')) AS timestamp_parsed,
  CASE WHEN regexp_full_match(replace(consommation, ',', '.'),
                              '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(replace(consommation, ',', '.') AS DOUBLE) END AS consommation_clean
FROM consommations_raw
"""

CLEAN_READINGS_SQL = f"""
WITH parsed AS ({_PARSED_READINGS}),
valid AS (
  SELECT * FROM parsed
  WHERE timestamp_parsed IS NOT NULL AND consommation_clean IS NOT NULL
    AND consommation_clean >= 0 AND consommation_clean < 10000),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY batiment_id, timestamp_parsed, type_energie
    ORDER BY consommation_clean, "timestamp", consommation, unite) AS rn
  FROM valid)
SELECT r.batiment_id, r."timestamp", r.type_energie, r.consommation, r.unite,
       r.timestamp_parsed, r.consommation_clean,
       CAST(r.timestamp_parsed AS DATE) AS date,
       CAST(hour(r.timestamp_parsed) AS INTEGER) AS hour,
       CAST(year(r.timestamp_parsed) AS INTEGER) AS year,
       CAST(month(r.timestamp_parsed) AS INTEGER) AS month,
       b.commune
FROM ranked r LEFT JOIN batiments b ON r.batiment_id = b.batiment_id
WHERE rn = 1
"""

CLEANING_REPORT_SQL = f"""
WITH parsed AS ({_PARSED_READINGS}),
tagged AS (
  SELECT *, CASE
    WHEN timestamp_parsed IS NULL THEN 'horodatage_invalide'
    WHEN consommation_clean IS NULL THEN 'valeur_non_numerique'
    WHEN consommation_clean < 0 THEN 'valeur_negative'
    WHEN consommation_clean >= 10000 THEN 'valeur_aberrante' END AS etape
  FROM parsed),
counts AS (
  SELECT count(*) AS entree,
    count(*) FILTER (WHERE etape = 'horodatage_invalide') AS s1,
    count(*) FILTER (WHERE etape = 'valeur_non_numerique') AS s2,
    count(*) FILTER (WHERE etape = 'valeur_negative') AS s3,
    count(*) FILTER (WHERE etape = 'valeur_aberrante') AS s4,
    count(*) FILTER (WHERE etape IS NULL) AS valid,
    (SELECT count(*) FROM (SELECT DISTINCT batiment_id, timestamp_parsed, type_energie
                           FROM tagged WHERE etape IS NULL)) AS conservees
  FROM tagged)
SELECT * FROM (
  SELECT 'entree' AS etape, entree AS nb_lignes FROM counts
  UNION ALL SELECT 'horodatage_invalide', s1 FROM counts
  UNION ALL SELECT 'valeur_non_numerique', s2 FROM counts
  UNION ALL SELECT 'valeur_negative', s3 FROM counts
  UNION ALL SELECT 'valeur_aberrante', s4 FROM counts
  UNION ALL SELECT 'doublon', valid - conservees FROM counts
  UNION ALL SELECT 'conservees', conservees FROM counts
  UNION ALL SELECT 'supprimees_total', entree - conservees FROM counts)
"""

COMMUNE_MONTHLY_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL})
SELECT commune, type_energie, year, month,
  CAST(round(sum(CAST(consommation_clean AS DECIMAL(24,8))), 2) AS DOUBLE) AS consommation_totale,
  {_mean2('consommation_clean')} AS consommation_moyenne,
  count(DISTINCT batiment_id) AS nb_batiments_actifs
FROM clean GROUP BY ALL
"""

HOURLY_ROLLUP_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL})
SELECT batiment_id, type_energie, date, hour, year, month,
  {_mean2('consommation_clean')} AS consommation_mean,
  CAST(round(min(CAST(consommation_clean AS DECIMAL(24,8))), 2) AS DOUBLE) AS consommation_min,
  CAST(round(max(CAST(consommation_clean AS DECIMAL(24,8))), 2) AS DOUBLE) AS consommation_max,
  count(*) AS consommation_par_jour
FROM clean GROUP BY ALL
"""

MONTHLY_ROLLUP_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL})
SELECT batiment_id, type_energie, year, month,
  {_mean2('consommation_clean')} AS consommation_mean,
  CAST(round(min(CAST(consommation_clean AS DECIMAL(24,8))), 2) AS DOUBLE) AS consommation_min,
  CAST(round(max(CAST(consommation_clean AS DECIMAL(24,8))), 2) AS DOUBLE) AS consommation_max,
  count(*) AS consommation_par_mois
FROM clean GROUP BY ALL
"""

DAILY_ROLLUP_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL})
SELECT batiment_id, type_energie, date,
  sum(consommation_clean) AS consommation_totale, avg(consommation_clean) AS consommation_moyenne,
  min(consommation_clean) AS consommation_min, max(consommation_clean) AS consommation_max,
  count(*) AS nb_lectures
FROM clean GROUP BY ALL
"""

HOURLY_PROFILE_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL})
SELECT batiment_id, type_energie, hour, avg(consommation_clean) AS consommation_moyenne,
  count(*) AS nb_lectures
FROM clean GROUP BY ALL
"""

YEARLY_CHANGE_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
t AS (
  SELECT batiment_id, type_energie, month,
    sum(consommation_clean) FILTER (WHERE year = 2023) AS total_2023,
    sum(consommation_clean) FILTER (WHERE year = 2024) AS total_2024
  FROM clean WHERE year IN (2023, 2024) GROUP BY ALL)
SELECT *, CASE WHEN total_2023 <> 0 THEN (total_2024 - total_2023) / total_2023 * 100 END AS evolution_pct
FROM t
"""

ENERGY_INTENSITY_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
t AS (SELECT batiment_id, year, sum(consommation_clean) AS consommation_kwh
      FROM clean WHERE unite = 'kWh' GROUP BY ALL)
SELECT t.batiment_id, t.year, b.type, b.surface_m2, t.consommation_kwh,
  CASE WHEN b.surface_m2 <> 0 THEN t.consommation_kwh / b.surface_m2 END AS intensite_kwh_m2
FROM t LEFT JOIN batiments b ON t.batiment_id = b.batiment_id
"""

INACTIVE_BUILDINGS_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
expected AS (
  SELECT b.batiment_id, e.type_energie, b.commune, b.type
  FROM batiments b, (VALUES ('electricite'), ('gaz'), ('eau')) e(type_energie))
SELECT * FROM expected x
WHERE NOT EXISTS (SELECT 1 FROM clean c
                  WHERE c.batiment_id = x.batiment_id AND c.type_energie = x.type_energie)
"""

READING_ANOMALIES_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
s AS (SELECT batiment_id, type_energie, avg(consommation_clean) AS moyenne,
             stddev_samp(consommation_clean) AS ecart_type
      FROM clean GROUP BY ALL),
scored AS (
  SELECT c.batiment_id, c.timestamp_parsed, c.type_energie, c.consommation_clean, s.moyenne, s.ecart_type,
         (c.consommation_clean - s.moyenne) / s.ecart_type AS score
  FROM clean c JOIN s USING (batiment_id, type_energie) WHERE s.ecart_type > 0)
SELECT * FROM scored WHERE abs(score) > 3
"""

QUALITY_AUDIT_SQL = r"""
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(replace(consommation, ',', '.'),
                 '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(replace(consommation, ',', '.') AS DOUBLE) END AS v
  FROM consommations_raw),
c AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE consommation IS NOT NULL
                     AND NOT regexp_full_match(consommation, '-?[0-9]+[.,]?[0-9]*')) AS non_numerique,
    count(*) FILTER (WHERE contains(consommation, ',')) AS virgule,
    count(*) FILTER (WHERE v < 0) AS negative,
    count(*) FILTER (WHERE v > 1000) AS superieure_seuil,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT batiment_id, "timestamp", type_energie FROM r)) AS doublon
  FROM r),
l AS (
  SELECT 'total' AS indicateur, total AS nombre, total FROM c
  UNION ALL SELECT 'non_numerique', non_numerique, total FROM c
  UNION ALL SELECT 'virgule', virgule, total FROM c
  UNION ALL SELECT 'negative', negative, total FROM c
  UNION ALL SELECT 'superieure_seuil', superieure_seuil, total FROM c
  UNION ALL SELECT 'doublon', doublon, total FROM c)
SELECT indicateur, nombre,
  CAST(round(CAST(nombre AS DECIMAL(38,10)) * 100 / total, 2) AS DOUBLE) AS pourcentage
FROM l
"""

TIMESTAMP_FORMAT_CENSUS_SQL = r"""
WITH f AS (
  SELECT CASE
    WHEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'iso_espace'
    WHEN try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S') IS NOT NULL THEN 'iso_t'
    WHEN try_strptime("timestamp", '%d/%m/%Y %H:%M') IS NOT NULL THEN 'jour_mois'
    WHEN try_strptime("timestamp", '%m/%d/%Y %H:%M:%S') IS NOT NULL THEN 'mois_jour_secondes'
    WHEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') IS NOT NULL THEN 'jour_mois_secondes'
    ELSE 'invalide' END AS format
  FROM consommations_raw),
labels AS (SELECT * FROM (VALUES ('iso_espace'), ('iso_t'), ('jour_mois'), ('mois_jour_secondes'),
                                 ('jour_mois_secondes'), ('invalide')) v(format))
SELECT l.format, count(f.format) AS nb_lignes,
  count(f.format) * 100.0 / (SELECT count(*) FROM consommations_raw) AS pct
FROM labels l LEFT JOIN f ON f.format = l.format GROUP BY l.format
"""

ENERGY_UNIT_PAIRS_SQL = """
SELECT type_energie, unite, count(*) AS nb_lignes FROM consommations_raw GROUP BY ALL
"""

ORPHAN_READINGS_SQL = f"""
WITH parsed AS ({_PARSED_READINGS})
SELECT batiment_id, count(*) AS nb_lignes, min(timestamp_parsed) AS premiere_lecture,
       max(timestamp_parsed) AS derniere_lecture
FROM parsed p
WHERE NOT EXISTS (SELECT 1 FROM batiments b WHERE b.batiment_id = p.batiment_id)
GROUP BY batiment_id
"""

MOST_MEASURED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY nb_lignes DESC, batiment_id) AS INTEGER) AS rang, batiment_id, nb_lignes
FROM (SELECT batiment_id, count(*) AS nb_lignes FROM consommations_raw GROUP BY batiment_id)
QUALIFY rang <= 20
"""

ENERGY_STATS_SQL = rf"""
WITH v AS (
  SELECT type_energie, CAST(replace(consommation, ',', '.') AS DECIMAL(24,8)) AS d
  FROM consommations_raw
  WHERE regexp_full_match(replace(consommation, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
SELECT type_energie, count(*) AS nb,
  {_mean2('CAST(d AS DOUBLE)')} AS moyenne,
  CAST(round(CAST(stddev_samp(CAST(d AS DOUBLE)) AS DECIMAL(38,10)), 2) AS DOUBLE) AS ecart_type,
  CAST(round(min(d), 2) AS DOUBLE) AS minimum,
  CAST(round(max(d), 2) AS DOUBLE) AS maximum,
  CAST(round(median(d), 2) AS DOUBLE) AS mediane
FROM v GROUP BY type_energie
"""


def _station_number(col: str) -> str:
    """A station measure: trimmed, unquoted, decimal comma replaced, parsed
    when it passes the number guard."""
    text = f"""replace(replace(replace(trim({col}), '"', ''), '''', ''), ',', '.')"""
    return (
        f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({text} AS DOUBLE) END"
    )


_MEASURES = ("temperature_c", "humidite_pct", "rayonnement_solaire_wm2", "vitesse_vent_kmh", "precipitation_mm")

_MASKED_WEATHER = f"""
parsed AS (
  SELECT commune, "timestamp" AS raw_ts,
    coalesce(
      try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'),
      try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S'),
      try_strptime("timestamp", '%d/%m/%Y %H:%M'),
      try_strptime("timestamp", '%m/%d/%Y %H:%M:%S')) AS ts,
    {", ".join(f"{m} AS raw_{m}, {_station_number(m)} AS {m}" for m in _MEASURES)}
  FROM meteo_raw),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY commune, ts
    ORDER BY raw_ts, {", ".join(f"raw_{m} NULLS LAST" for m in _MEASURES)}) AS rn
  FROM parsed WHERE ts IS NOT NULL),
masked AS (
  SELECT commune, ts, epoch_us(ts) AS x,
    CASE WHEN temperature_c BETWEEN -40 AND 50 THEN temperature_c END AS temperature_c,
    CASE WHEN humidite_pct < 0 THEN 0.0 WHEN humidite_pct > 100 THEN 100.0 ELSE humidite_pct END AS humidite_pct,
    CASE WHEN rayonnement_solaire_wm2 < 0 THEN 0.0 ELSE rayonnement_solaire_wm2 END AS rayonnement_solaire_wm2,
    vitesse_vent_kmh, precipitation_mm
  FROM ranked WHERE rn = 1)
"""

CLEAN_WEATHER_SQL = f"""
WITH {_MASKED_WEATHER},
neighbours AS (
  SELECT *,
    last_value(temperature_c IGNORE NULLS) OVER up AS t_y0,
    last_value(CASE WHEN temperature_c IS NOT NULL THEN x END IGNORE NULLS) OVER up AS t_x0,
    first_value(temperature_c IGNORE NULLS) OVER down AS t_y1,
    first_value(CASE WHEN temperature_c IS NOT NULL THEN x END IGNORE NULLS) OVER down AS t_x1,
    last_value(humidite_pct IGNORE NULLS) OVER up AS h_y0,
    last_value(CASE WHEN humidite_pct IS NOT NULL THEN x END IGNORE NULLS) OVER up AS h_x0,
    first_value(humidite_pct IGNORE NULLS) OVER down AS h_y1,
    first_value(CASE WHEN humidite_pct IS NOT NULL THEN x END IGNORE NULLS) OVER down AS h_x1,
    last_value(precipitation_mm IGNORE NULLS) OVER up AS p_last
  FROM masked
  WINDOW up AS (PARTITION BY commune ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         down AS (PARTITION BY commune ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT commune, ts AS "timestamp",
  coalesce(temperature_c, t_y0 + (t_y1 - t_y0) * (x - t_x0) / nullif(t_x1 - t_x0, 0), t_y0) AS temperature_c,
  coalesce(humidite_pct, h_y0 + (h_y1 - h_y0) * (x - h_x0) / nullif(h_x1 - h_x0, 0), h_y0) AS humidite_pct,
  rayonnement_solaire_wm2, vitesse_vent_kmh, p_last AS precipitation_mm,
  CAST(day(ts) AS INTEGER) AS day, CAST(month(ts) AS INTEGER) AS month,
  CAST(quarter(ts) AS INTEGER) AS season, CAST(isodow(ts) - 1 AS INTEGER) AS weekday
FROM neighbours
"""

ENRICH_READINGS_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
weather AS ({CLEAN_WEATHER_SQL}),
joined AS (
  SELECT c.*, w.temperature_c, w.humidite_pct, w.rayonnement_solaire_wm2, w.vitesse_vent_kmh,
    w.precipitation_mm, w.day, w.season, w.weekday,
    b.nom, b.type, b.surface_m2, b.annee_construction, b.classe_energetique, b.nb_occupants_moyen,
    t.date_debut, t.date_fin, t.tarif_unitaire
  FROM clean c
  JOIN weather w ON w.commune = c.commune AND w."timestamp" = date_trunc('hour', c.timestamp_parsed)
  LEFT JOIN batiments b ON b.batiment_id = c.batiment_id
  LEFT JOIN tarifs_energie t ON t.type_energie = c.type_energie AND c.date BETWEEN t.date_debut AND t.date_fin),
derived AS (
  SELECT *,
    CASE WHEN nb_occupants_moyen <> 0 THEN consommation_clean / nb_occupants_moyen END AS consommation_par_occupant,
    CASE WHEN surface_m2 <> 0 THEN consommation_clean / surface_m2 END AS consommation_par_m2,
    consommation_clean * tarif_unitaire AS cout_instantane,
    sum(consommation_clean) OVER (PARTITION BY batiment_id, year, type_energie) AS _total
  FROM joined),
typed AS (
  SELECT *, CASE WHEN surface_m2 <> 0 THEN _total / surface_m2 END AS IPE,
    avg(consommation_par_m2) OVER (PARTITION BY type, type_energie) AS moyenne_type
  FROM derived)
SELECT * EXCLUDE (_total),
  CASE WHEN moyenne_type <> 0 THEN (consommation_par_m2 - moyenne_type) / moyenne_type * 100 END
    AS ecart_moyenne_categorie_pct
FROM typed
"""

BUILDING_COSTS_SQL = f"""
WITH e AS ({ENRICH_READINGS_SQL})
SELECT batiment_id, sum(cout_instantane) AS cout_total, avg(cout_instantane) AS cout_moyen,
  count(*) AS nb_lectures, count(*) FILTER (WHERE cout_instantane IS NULL) AS nb_sans_tarif
FROM e GROUP BY batiment_id
"""

SEGMENT_STATS_SQL = f"""
WITH e AS ({ENRICH_READINGS_SQL})
SELECT type_energie, type, commune, sum(consommation_clean) AS consommation_totale,
  avg(consommation_clean) AS consommation_moyenne, sum(cout_instantane) AS cout_total,
  count(*) AS nb_enregistrements
FROM e GROUP BY ALL
"""

RATING_SHARE_SQL = f"""
WITH e AS ({ENRICH_READINGS_SQL}),
t AS (SELECT type_energie, classe_energetique, sum(consommation_clean) AS consommation_totale FROM e GROUP BY ALL)
SELECT *, CASE WHEN sum(consommation_totale) OVER (PARTITION BY type_energie) <> 0
  THEN consommation_totale / sum(consommation_totale) OVER (PARTITION BY type_energie) * 100 END AS part_pct
FROM t
"""

MONTHLY_TOTAL_SQL = f"""
WITH e AS ({ENRICH_READINGS_SQL})
SELECT year, month, type_energie, make_date(year, month, 1) AS date, sum(consommation_clean) AS consommation_totale
FROM e GROUP BY ALL
"""

TOP_CONSUMERS_SQL = f"""
WITH e AS ({ENRICH_READINGS_SQL}),
t AS (SELECT type_energie, batiment_id, sum(consommation_clean) AS consommation_totale FROM e GROUP BY ALL)
SELECT type_energie,
  CAST(row_number() OVER (PARTITION BY type_energie ORDER BY consommation_totale DESC, batiment_id) AS INTEGER) AS rang,
  batiment_id, consommation_totale
FROM t QUALIFY rang <= 5
"""

BOX_STATS_SQL = f"""
WITH e AS ({ENRICH_READINGS_SQL}),
q AS (
  SELECT type_energie, type, count(*) AS n,
    quantile_cont(consommation_clean, 0.25) AS q1, quantile_cont(consommation_clean, 0.5) AS mediane,
    quantile_cont(consommation_clean, 0.75) AS q3
  FROM e GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.type_energie, f.type, f.n, f.q1, f.mediane, f.q3,
  least(min(e.consommation_clean) FILTER (WHERE e.consommation_clean >= f.lo), f.q1) AS moustache_basse,
  greatest(max(e.consommation_clean) FILTER (WHERE e.consommation_clean <= f.hi), f.q3) AS moustache_haute,
  count(*) FILTER (WHERE e.consommation_clean < least(f.lo, f.q1) OR e.consommation_clean > greatest(f.hi, f.q3))
    AS nb_aberrants
FROM e JOIN f ON e.type_energie = f.type_energie AND e.type IS NOT DISTINCT FROM f.type
GROUP BY f.type_energie, f.type, f.n, f.q1, f.mediane, f.q3
"""

HOUR_WEEKDAY_MATRIX_SQL = f"""
WITH e AS ({ENRICH_READINGS_SQL}),
grid AS (SELECT DISTINCT type_energie, CAST(h AS INTEGER) AS hour FROM e, range(24) r(h))
SELECT g.type_energie, g.hour,
  {", ".join(f"avg(e.consommation_clean) FILTER (WHERE isodow(e.timestamp_parsed) = {i + 1}) AS {d}" for i, d in enumerate(("lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi", "dimanche")))}
FROM grid g LEFT JOIN e ON e.type_energie = g.type_energie AND e.hour = g.hour
GROUP BY g.type_energie, g.hour
"""

TEMPERATURE_GAS_FIT_SQL = f"""
WITH e AS ({ENRICH_READINGS_SQL}),
g AS (SELECT temperature_c AS x, consommation_clean AS y FROM e
      WHERE type_energie = 'gaz' AND temperature_c IS NOT NULL),
s AS (SELECT count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
             avg(x) AS mx, avg(y) AS my FROM g)
SELECT CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS pente,
  CASE WHEN n >= 2 AND sxx > 0 THEN my - sxy / sxx * mx END AS ordonnee,
  CASE WHEN n >= 2 AND sxx > 0 THEN CASE WHEN syy > 0 THEN sxy * sxy / (sxx * syy) ELSE 1.0 END END AS r2,
  n
FROM s
"""


def _gaps(source: str, keys: str, hour_expr: str) -> str:
    """Outage report over distinct hours per series."""
    return f"""
h AS (SELECT DISTINCT {keys}, {hour_expr} AS h FROM {source}),
s AS (SELECT *, h - lag(h) OVER (PARTITION BY {keys} ORDER BY h) AS step FROM h)
SELECT {keys}, min(h) AS premiere_heure, max(h) AS derniere_heure,
  CAST(epoch(max(h) - min(h)) / 3600 + 1 AS BIGINT) AS nb_heures_attendues,
  count(*) AS nb_heures_presentes,
  CAST(epoch(max(h) - min(h)) / 3600 + 1 AS BIGINT) - count(*) AS nb_heures_manquantes,
  CAST(coalesce(max(epoch(step) / 3600 - 1), 0) AS BIGINT) AS plus_long_trou_h
FROM s GROUP BY {keys}
"""


METER_GAP_REPORT_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
{_gaps("clean", "batiment_id, type_energie", "date_trunc('hour', timestamp_parsed)")}
"""

WEATHER_GAP_REPORT_SQL = f"""
WITH weather AS ({CLEAN_WEATHER_SQL}),
{_gaps("weather", "commune", '"timestamp"')}
"""

WEATHER_MATCH_RATE_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}), weather AS ({CLEAN_WEATHER_SQL})
SELECT c.commune, count(*) AS nb_lectures,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM weather w
                   WHERE w.commune = c.commune AND w."timestamp" = date_trunc('hour', c.timestamp_parsed))) AS nb_avec_meteo,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM weather w
                   WHERE w.commune = c.commune AND w."timestamp" = date_trunc('hour', c.timestamp_parsed))) * 100.0
    / count(*) AS taux_pct
FROM clean c GROUP BY c.commune
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH p AS ({_PARSED_READINGS}),
d AS (SELECT CAST(recu_a AS DATE) AS date_reception, type_energie,
             epoch(CAST(recu_a AS TIMESTAMP)) - epoch(timestamp_parsed) AS delay FROM p)
SELECT date_reception, type_energie, count(*) AS nb_lignes,
  count(*) FILTER (WHERE delay > 86400) AS nb_retard_24h,
  count(*) FILTER (WHERE delay > 7 * 86400) AS nb_retard_7j,
  max(delay) / 3600.0 AS retard_max_h
FROM d GROUP BY ALL
"""

COMMUNE_TYPE_TOTALS_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
c AS (SELECT c.*, b.type FROM clean c LEFT JOIN batiments b ON b.batiment_id = c.batiment_id)
SELECT 'commune' AS niveau, type_energie, commune, CAST(NULL AS VARCHAR) AS type,
  sum(consommation_clean) AS consommation_totale, count(*) AS nb_lectures, count(DISTINCT batiment_id) AS nb_batiments
FROM c GROUP BY type_energie, commune
UNION ALL
SELECT 'type', type_energie, NULL, type, sum(consommation_clean), count(*), count(DISTINCT batiment_id)
FROM c GROUP BY type_energie, type
"""

PERIOD_COSTS_SQL = f"""
WITH e AS (SELECT * FROM ({ENRICH_READINGS_SQL}) WHERE cout_instantane IS NOT NULL)
SELECT 'jour' AS niveau, batiment_id, year, month, date, sum(cout_instantane) AS cout, count(*) AS nb_lectures
FROM e GROUP BY batiment_id, year, month, date
UNION ALL SELECT 'mois', batiment_id, year, month, NULL, sum(cout_instantane), count(*) FROM e GROUP BY batiment_id, year, month
UNION ALL SELECT 'annee', batiment_id, year, NULL, NULL, sum(cout_instantane), count(*) FROM e GROUP BY batiment_id, year
UNION ALL SELECT 'batiment', batiment_id, NULL, NULL, NULL, sum(cout_instantane), count(*) FROM e GROUP BY batiment_id
"""

PERFORMANCE_INDEX_SQL = f"""
WITH e AS ({ENRICH_READINGS_SQL})
SELECT batiment_id, year, type_energie, sum(consommation_clean) AS consommation_totale,
  max(surface_m2) AS surface_m2,
  CASE WHEN max(surface_m2) <> 0 THEN sum(consommation_clean) / max(surface_m2) END AS IPE
FROM e GROUP BY ALL
"""

CATEGORY_DEVIATION_SQL = f"""
WITH e AS ({ENRICH_READINGS_SQL}),
b AS (SELECT batiment_id, type_energie, any_value(type) AS type, avg(consommation_par_m2) AS par_m2_moyen
      FROM e GROUP BY batiment_id, type_energie),
t AS (SELECT type, type_energie, avg(consommation_par_m2) AS moyenne_type FROM e GROUP BY ALL)
SELECT b.batiment_id, b.type_energie, b.type, b.par_m2_moyen, t.moyenne_type,
  CASE WHEN t.moyenne_type <> 0 THEN (b.par_m2_moyen - t.moyenne_type) / t.moyenne_type * 100 END AS ecart_pct
FROM b LEFT JOIN t ON t.type = b.type AND t.type_energie = b.type_energie
"""

ACTUAL_VS_EXPECTED_SQL = f"""
WITH e AS ({ENRICH_READINGS_SQL}),
g AS (SELECT type_energie, type, classe_energetique, avg(consommation_par_m2) AS reel, avg(moyenne_type) AS attendu
      FROM e GROUP BY ALL)
SELECT *, CASE WHEN attendu <> 0 THEN (reel - attendu) / attendu * 100 END AS ecart_pct FROM g
"""

RATING_MEAN_SQL = f"""
WITH e AS ({ENRICH_READINGS_SQL})
SELECT type_energie, classe_energetique, avg(consommation_clean) AS consommation_moyenne, count(*) AS nb_lectures,
  count(DISTINCT batiment_id) AS nb_batiments
FROM e GROUP BY ALL
"""

RATING_BY_TYPE_SQL = f"""
WITH e AS ({ENRICH_READINGS_SQL})
SELECT type_energie, classe_energetique, type, count(*) AS nb, avg(consommation_clean) AS moyenne,
  median(consommation_clean) AS mediane
FROM e GROUP BY ALL
"""

MONTHLY_MEAN_SQL = f"""
WITH e AS ({ENRICH_READINGS_SQL})
SELECT year, month, type_energie, avg(consommation_clean) AS consommation_moyenne, count(*) AS nb_lectures
FROM e GROUP BY ALL
"""

SEASONAL_PROFILE_SQL = f"""
WITH m AS (
  SELECT year, month, type_energie, avg(consommation_clean) AS v FROM ({ENRICH_READINGS_SQL}) GROUP BY ALL)
SELECT month, type_energie, avg(v) AS moyenne, min(v) AS minimum, max(v) AS maximum, count(*) AS nb_annees
FROM m GROUP BY ALL
"""

BOTTOM_CONSUMERS_SQL = f"""
WITH e AS ({ENRICH_READINGS_SQL}),
t AS (SELECT type_energie, batiment_id, sum(consommation_clean) AS consommation_totale FROM e GROUP BY ALL)
SELECT type_energie,
  CAST(row_number() OVER (PARTITION BY type_energie ORDER BY consommation_totale, batiment_id) AS INTEGER) AS rang,
  batiment_id, consommation_totale
FROM t QUALIFY rang <= 5
"""

TOP_INTENSITY_SQL = f"""
WITH e AS ({ENRICH_READINGS_SQL}),
t AS (SELECT type_energie, batiment_id, sum(consommation_clean) / max(surface_m2) AS intensite
      FROM e WHERE surface_m2 <> 0 GROUP BY ALL)
SELECT type_energie,
  CAST(row_number() OVER (PARTITION BY type_energie ORDER BY intensite DESC, batiment_id) AS INTEGER) AS rang,
  batiment_id, intensite
FROM t QUALIFY rang <= 5
"""

ENERGY_PIVOT_SQL = f"""
WITH e AS ({ENRICH_READINGS_SQL})
SELECT date_trunc('hour', timestamp_parsed) AS "timestamp",
  sum(consommation_clean) FILTER (WHERE type_energie = 'eau') AS eau,
  sum(consommation_clean) FILTER (WHERE type_energie = 'electricite') AS electricite,
  sum(consommation_clean) FILTER (WHERE type_energie = 'gaz') AS gaz
FROM e GROUP BY 1
"""

CORRELATION_FEATURES_SQL = f"""
WITH e AS ({ENRICH_READINGS_SQL}), w AS ({CLEAN_WEATHER_SQL}),
g AS (
  SELECT commune, date_trunc('hour', timestamp_parsed) AS "timestamp",
    sum(consommation_clean) FILTER (WHERE type_energie = 'eau') AS eau,
    sum(consommation_clean) FILTER (WHERE type_energie = 'electricite') AS electricite,
    sum(consommation_clean) FILTER (WHERE type_energie = 'gaz') AS gaz,
    avg(surface_m2) AS surface_m2, avg(annee_construction) AS annee_construction,
    avg(nb_occupants_moyen) AS nb_occupants_moyen
  FROM e GROUP BY 1, 2)
SELECT g.commune, g."timestamp", g.eau, g.electricite, g.gaz, w.temperature_c, w.humidite_pct,
  w.rayonnement_solaire_wm2, w.vitesse_vent_kmh, w.precipitation_mm, g.surface_m2, g.annee_construction,
  g.nb_occupants_moyen
FROM g JOIN w ON w.commune = g.commune AND w."timestamp" = g."timestamp"
"""

DESCRIBE_WEATHER_SQL = f"""
WITH w AS ({CLEAN_WEATHER_SQL}),
l AS (UNPIVOT w ON temperature_c, humidite_pct, rayonnement_solaire_wm2, vitesse_vent_kmh, precipitation_mm
      INTO NAME variable VALUE v)
SELECT variable, count(v) AS nb, avg(v) AS moyenne, stddev_samp(v) AS ecart_type, min(v) AS minimum,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS mediane, quantile_cont(v, 0.75) AS q75, max(v) AS maximum
FROM l GROUP BY variable
"""

WEATHER_RANGE_VIOLATIONS_SQL = f"""
WITH p AS (SELECT {_station_number("temperature_c")} AS t, {_station_number("humidite_pct")} AS h,
                  {_station_number("rayonnement_solaire_wm2")} AS r FROM meteo_raw)
SELECT 'temperature_c' AS variable, -40.0 AS borne_min, 50.0 AS borne_max,
  count(*) FILTER (WHERE t < -40) AS nb_sous, count(*) FILTER (WHERE t > 50) AS nb_sur FROM p
UNION ALL SELECT 'humidite_pct', 0.0, 100.0, count(*) FILTER (WHERE h < 0), count(*) FILTER (WHERE h > 100) FROM p
UNION ALL SELECT 'rayonnement_solaire_wm2', 0.0, NULL, count(*) FILTER (WHERE r < 0), 0 FROM p
"""

SOLAR_ELECTRICITY_FIT_SQL = f"""
WITH e AS ({ENRICH_READINGS_SQL}),
g AS (SELECT rayonnement_solaire_wm2 AS x, consommation_clean AS y FROM e
      WHERE type_energie = 'electricite' AND rayonnement_solaire_wm2 IS NOT NULL),
s AS (SELECT count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
             avg(x) AS mx, avg(y) AS my FROM g)
SELECT CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS pente,
  CASE WHEN n >= 2 AND sxx > 0 THEN my - sxy / sxx * mx END AS ordonnee,
  CASE WHEN n >= 2 AND sxx > 0 THEN CASE WHEN syy > 0 THEN sxy * sxy / (sxx * syy) ELSE 1.0 END END AS r2,
  n
FROM s
"""

TOP_COMMUNE_TRENDS_SQL = f"""
WITH m AS ({COMMUNE_MONTHLY_SQL}),
r AS (SELECT type_energie, commune,
        row_number() OVER (PARTITION BY type_energie ORDER BY sum(consommation_totale) DESC, commune) AS rang
      FROM m WHERE commune IS NOT NULL GROUP BY type_energie, commune)
SELECT m.type_energie, CAST(r.rang AS INTEGER) AS rang, m.commune, m.year, m.month, m.consommation_totale,
  m.nb_batiments_actifs
FROM m JOIN r ON r.type_energie = m.type_energie AND r.commune = m.commune WHERE r.rang <= 6
"""


def _profile(table: str, columns, null_tokens=()) -> str:
    """Column profile: one row per column, missing = NULL, empty text or a
    null token."""
    parts = []
    for name, kind in columns:
        if kind == "string":
            tokens = ", ".join(["''", *[f"'{t}'" for t in null_tokens]])
            present = f"({name} IS NOT NULL AND {name} NOT IN ({tokens}))"
        else:
            present = f"({name} IS NOT NULL)"
        parts.append(
            f"SELECT '{name}' AS colonne, '{kind}' AS type_donnee, count(*) AS nb_lignes, "
            f"count(*) FILTER (WHERE NOT {present}) AS nb_manquants, "
            f"CAST(round(CAST(count(*) FILTER (WHERE {present}) AS DECIMAL(38,10)) * 100 / count(*), 2) AS DOUBLE) AS pct_completude, "
            f"count(DISTINCT CASE WHEN {present} THEN {name} END) AS nb_distincts FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _profile(
    "consommations_raw",
    [("batiment_id", "string"), ('"timestamp"', "string"), ("type_energie", "string"), ("consommation", "string"),
     ("unite", "string"), ("recu_a", "timestamp")],
).replace("""'"timestamp"' AS colonne""", "'timestamp' AS colonne")

WEATHER_COLUMN_PROFILE_SQL = _profile(
    "meteo_raw",
    [("commune", "string"), ('"timestamp"', "string"), *[(m, "string") for m in _MEASURES]],
    null_tokens=("NA", "null"),
).replace("""'"timestamp"' AS colonne""", "'timestamp' AS colonne")

NON_NUMERIC_ROWS_SQL = """
SELECT * FROM consommations_raw
WHERE consommation IS NOT NULL AND NOT regexp_full_match(consommation, '-?[0-9]+[.,]?[0-9]*')
"""

WEATHER_REPORT_SQL = f"""
WITH raw AS (SELECT {_station_number("temperature_c")} AS temperature_c, {_station_number("humidite_pct")} AS humidite_pct,
                    {_station_number("precipitation_mm")} AS precipitation_mm FROM meteo_raw),
clean AS ({CLEAN_WEATHER_SQL})
{" UNION ALL ".join(
    f"SELECT '{stage}' AS etape, '{m}' AS variable, count(*) AS nb_lignes, count(*) FILTER (WHERE {m} IS NULL) AS nb_manquants, "
    f"min({m}) AS valeur_min, max({m}) AS valeur_max FROM {src}"
    for stage, src in (("brut", "raw"), ("propre", "clean"))
    for m in ("temperature_c", "humidite_pct", "precipitation_mm"))}
"""

SURFACE_VS_CONSUMPTION_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}),
p AS (SELECT c.type_energie, c.batiment_id, CAST(max(b.surface_m2) AS DOUBLE) AS s, sum(c.consommation_clean) AS t
      FROM clean c JOIN batiments b ON b.batiment_id = c.batiment_id GROUP BY c.type_energie, c.batiment_id),
e AS (SELECT type_energie, min(s) AS slo, max(s) AS shi, min(t) AS tlo, max(t) AS thi FROM p GROUP BY type_energie),
b AS (
  SELECT p.type_energie,
    CAST(CASE WHEN shi = slo THEN 1 ELSE least(floor((s - slo) / ((shi - slo) / 10)) + 1, 10) END AS INTEGER) AS bin_surface,
    CAST(CASE WHEN thi = tlo THEN 1 ELSE least(floor((t - tlo) / ((thi - tlo) / 10)) + 1, 10) END AS INTEGER) AS bin_conso
  FROM p JOIN e USING (type_energie))
SELECT type_energie, 'joint' AS niveau, bin_surface, bin_conso, count(*) AS nb FROM b GROUP BY type_energie, bin_surface, bin_conso
UNION ALL SELECT type_energie, 'surface', bin_surface, NULL, count(*) FROM b GROUP BY type_energie, bin_surface
UNION ALL SELECT type_energie, 'conso', NULL, bin_conso, count(*) FROM b GROUP BY type_energie, bin_conso
"""

PEER_OUTLIERS_SQL = f"""
WITH i AS (SELECT * FROM ({ENERGY_INTENSITY_SQL}) WHERE type IS NOT NULL AND intensite_kwh_m2 IS NOT NULL),
m AS (SELECT type, year, median(intensite_kwh_m2) AS mediane_categorie FROM i GROUP BY type, year)
SELECT i.batiment_id, i.year, i.type, i.intensite_kwh_m2, m.mediane_categorie,
  i.intensite_kwh_m2 / m.mediane_categorie AS ratio
FROM i JOIN m USING (type, year) WHERE i.intensite_kwh_m2 > 3 * m.mediane_categorie
"""

BUILDING_HEATING_FIT_SQL = f"""
WITH e AS ({ENRICH_READINGS_SQL}),
s AS (SELECT batiment_id, count(*) AS n, regr_sxx(consommation_clean, temperature_c) AS sxx,
             regr_syy(consommation_clean, temperature_c) AS syy, regr_sxy(consommation_clean, temperature_c) AS sxy,
             avg(temperature_c) AS mx, avg(consommation_clean) AS my
      FROM e WHERE type_energie = 'gaz' AND temperature_c IS NOT NULL GROUP BY batiment_id)
SELECT batiment_id,
  CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS pente,
  CASE WHEN n >= 2 AND sxx > 0 THEN my - sxy / sxx * mx END AS ordonnee,
  CASE WHEN n >= 2 AND sxx > 0 THEN CASE WHEN syy > 0 THEN sxy * sxy / (sxx * syy) ELSE 1.0 END END AS r2,
  n
FROM s
"""

SCATTER_BINS_SQL = f"""
WITH e AS ({ENRICH_READINGS_SQL}),
p AS (SELECT temperature_c AS x, consommation_clean AS y FROM e WHERE type_energie = 'gaz' AND temperature_c IS NOT NULL),
x AS (SELECT min(x) AS xlo, max(x) AS xhi, min(y) AS ylo, max(y) AS yhi FROM p),
b AS (
  SELECT CAST(CASE WHEN xhi = xlo THEN 1 ELSE least(floor((x - xlo) / ((xhi - xlo) / 50)) + 1, 50) END AS INTEGER) AS bin_x,
         CAST(CASE WHEN yhi = ylo THEN 1 ELSE least(floor((y - ylo) / ((yhi - ylo) / 50)) + 1, 50) END AS INTEGER) AS bin_y,
         xlo, xhi, ylo, yhi
  FROM p, x)
SELECT bin_x, bin_y, xlo + (bin_x - 1) * ((xhi - xlo) / 50) AS x_bas, xlo + bin_x * ((xhi - xlo) / 50) AS x_haut,
  ylo + (bin_y - 1) * ((yhi - ylo) / 50) AS y_bas, ylo + bin_y * ((yhi - ylo) / 50) AS y_haut, count(*) AS nb
FROM b GROUP BY ALL
"""

DENSITY_PROFILE_SQL = f"""
WITH e AS ({ENRICH_READINGS_SQL}),
v AS (SELECT type, consommation_clean AS v FROM e WHERE type_energie = 'electricite' AND type IS NOT NULL),
s AS (SELECT type, count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h
      FROM v GROUP BY type),
g AS (SELECT s.*, CAST(p AS INTEGER) AS point, lo + p * (hi - lo) / 99 AS x FROM s, range(100) r(p))
SELECT g.type, g.point, g.x,
  CASE WHEN g.n >= 2 AND g.h > 0 THEN sum(exp(-0.5 * pow((g.x - v.v) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) END AS densite
FROM g JOIN v ON v.type = g.type GROUP BY g.type, g.point, g.x, g.n, g.h
"""


def _pearson(x: str, y: str, where: str = "TRUE") -> str:
    n = f"regr_count({y}, {x}) FILTER (WHERE {where})"
    sxx = f"regr_sxx({y}, {x}) FILTER (WHERE {where})"
    syy = f"regr_syy({y}, {x}) FILTER (WHERE {where})"
    sxy = f"regr_sxy({y}, {x}) FILTER (WHERE {where})"
    return f"CASE WHEN {n} >= 2 AND {sxx} > 0 AND {syy} > 0 THEN {sxy} / sqrt({sxx} * {syy}) END", n


_CORRELATION_VARIABLES = ("eau", "electricite", "gaz", *_MEASURES, "surface_m2", "annee_construction", "nb_occupants_moyen")

CORRELATION_MATRIX_SQL = f"""
WITH f AS ({CORRELATION_FEATURES_SQL})
{" UNION ALL ".join(
    f"SELECT '{a}' AS variable1, '{b}' AS variable2, {_pearson(a, b)[0]} AS correlation, "
    f"CAST({_pearson(a, b)[1]} AS BIGINT) AS n FROM f"
    for a in _CORRELATION_VARIABLES for b in _CORRELATION_VARIABLES)}
"""

SEASONAL_ENERGY_PAIRS_SQL = f"""
WITH f AS ({CORRELATION_FEATURES_SQL})
{" UNION ALL ".join(
    f"SELECT '{season}' AS saison, '{a}' AS variable1, '{b}' AS variable2, "
    f"{_pearson(a, b, f'month(timestamp) IN ({months})')[0]} AS correlation, "
    f"CAST({_pearson(a, b, f'month(timestamp) IN ({months})')[1]} AS BIGINT) AS n FROM f"
    for season, months in (("hiver", "12, 1, 2"), ("printemps", "3, 4, 5"), ("ete", "6, 7, 8"), ("automne", "9, 10, 11"))
    for a, b in (("eau", "electricite"), ("eau", "gaz"), ("electricite", "gaz")))}
"""


WEATHER_FILL_REPORT_SQL = f"""
WITH {_MASKED_WEATHER},
clean AS ({CLEAN_WEATHER_SQL})
{" UNION ALL ".join(
    f"SELECT m.commune, '{v}' AS variable, count(*) AS nb_lignes, count(*) FILTER (WHERE m.{v} IS NULL) AS nb_manquants, "
    f"count(*) FILTER (WHERE m.{v} IS NULL AND c.{v} IS NOT NULL) AS nb_remplis, "
    f"count(*) FILTER (WHERE c.{v} IS NULL) AS nb_restants "
    f"FROM masked m JOIN clean c ON c.commune = m.commune AND c.\"timestamp\" = m.ts GROUP BY m.commune"
    for v in ("temperature_c", "humidite_pct", "precipitation_mm"))}
"""

CORRELATION_PAIRS_SQL = f"SELECT * FROM ({CORRELATION_MATRIX_SQL}) WHERE variable1 <> variable2"

STRONG_CORRELATIONS_SQL = f"SELECT * FROM ({CORRELATION_PAIRS_SQL}) WHERE abs(correlation) > 0.5"

REGRESSION_BAND_SQL = f"""
WITH e AS ({ENRICH_READINGS_SQL}),
g AS (SELECT temperature_c AS x, consommation_clean AS y FROM e WHERE type_energie = 'gaz' AND temperature_c IS NOT NULL),
s AS (SELECT count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
             avg(x) AS mx, avg(y) AS my, min(x) AS lo, max(x) AS hi FROM g),
f AS (SELECT *, CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS b,
             CASE WHEN n >= 2 AND sxx > 0 THEN my - sxy / sxx * mx END AS a FROM s WHERE n > 0),
p AS (SELECT f.*, CAST(r AS INTEGER) AS point, lo + r * (hi - lo) / 99 AS x FROM f, range(100) t(r)),
q AS (SELECT *, a + b * x AS ajuste,
        CASE WHEN n >= 3 AND a IS NOT NULL
             THEN 1.96 * sqrt(greatest(0, (syy - sxy * sxy / sxx) / (n - 2))) * sqrt(1.0 / n + pow(x - mx, 2) / sxx) END AS demi
      FROM p)
SELECT point, x, ajuste, ajuste - demi AS borne_basse, ajuste + demi AS borne_haute FROM q
"""

_MODEL_ROWS = f"""
SELECT batiment_id, type_energie, timestamp_parsed, consommation_clean AS y, temperature_c AS t,
  CASE WHEN weekday BETWEEN 0 AND 4 AND hour BETWEEN 8 AND 18 THEN 1.0 ELSE 0.0 END AS o
FROM ({ENRICH_READINGS_SQL}) WHERE temperature_c IS NOT NULL
"""

EXPECTED_CONSUMPTION_MODEL_SQL = f"""
WITH r AS ({_MODEL_ROWS}),
m AS (SELECT batiment_id, type_energie, count(*) AS n, avg(t) AS mt, avg(o) AS mo, avg(y) AS my,
        var_pop(t) * count(*) AS stt, var_pop(o) * count(*) AS soo, var_pop(y) * count(*) AS syy,
        covar_pop(t, o) * count(*) AS sto, covar_pop(t, y) * count(*) AS sty, covar_pop(o, y) * count(*) AS soy
      FROM r GROUP BY ALL),
c AS (SELECT *, stt * soo - sto * sto AS det,
        n >= 3 AND stt > 0 AND soo > 0 AND stt * soo - sto * sto > 1e-9 * stt * soo AS ok FROM m),
k AS (SELECT *, CASE WHEN ok THEN (sty * soo - soy * sto) / det END AS coef_temperature,
        CASE WHEN ok THEN (soy * stt - sty * sto) / det END AS coef_ouvre FROM c),
z AS (SELECT *, greatest(0, syy - coef_temperature * sty - coef_ouvre * soy) AS rss FROM k)
SELECT batiment_id, type_energie, n, my - coef_temperature * mt - coef_ouvre * mo AS constante, coef_temperature, coef_ouvre,
  CASE WHEN syy > 0 THEN 1 - rss / syy END AS r2,
  CASE WHEN n > 3 THEN sqrt(rss / (n - 3)) END AS ecart_type_residu
FROM z
"""

WEATHER_ADJUSTED_ANOMALIES_SQL = f"""
WITH r AS ({_MODEL_ROWS}),
m AS (SELECT * FROM ({EXPECTED_CONSUMPTION_MODEL_SQL}) WHERE coef_temperature IS NOT NULL AND ecart_type_residu > 0),
s AS (SELECT r.batiment_id, r.timestamp_parsed, r.type_energie, r.y AS consommation_clean,
        m.constante + m.coef_temperature * r.t + m.coef_ouvre * r.o AS attendu, m.ecart_type_residu
      FROM r JOIN m USING (batiment_id, type_energie))
SELECT batiment_id, timestamp_parsed, type_energie, consommation_clean, attendu, consommation_clean - attendu AS residu,
  (consommation_clean - attendu) / ecart_type_residu AS score
FROM s WHERE abs((consommation_clean - attendu) / ecart_type_residu) > 3
"""

TARIFF_COVERAGE_SQL = """
WITH t AS (SELECT row_number() OVER () AS id, * FROM tarifs_energie),
s AS (SELECT type_energie, count(*) AS nb_periodes, min(date_debut) AS premier_jour, max(date_fin) AS dernier_jour,
        count(*) FILTER (WHERE date_fin < date_debut) AS nb_invalides FROM t GROUP BY type_energie),
d AS (SELECT DISTINCT type_energie, CAST(unnest(generate_series(date_debut, date_fin, INTERVAL 1 DAY)) AS DATE) AS day
      FROM t WHERE date_fin >= date_debut),
o AS (SELECT a.type_energie, count(*) AS pairs FROM t a JOIN t b
        ON a.type_energie = b.type_energie AND a.id < b.id
       AND a.date_fin >= a.date_debut AND b.date_fin >= b.date_debut
       AND a.date_debut <= b.date_fin AND b.date_debut <= a.date_fin
      GROUP BY a.type_energie)
SELECT s.type_energie, s.nb_periodes, s.premier_jour, s.dernier_jour,
  greatest(0, datediff('day', s.premier_jour, s.dernier_jour) + 1
    - (SELECT count(*) FROM d WHERE d.type_energie = s.type_energie)) AS nb_jours_non_couverts,
  coalesce(o.pairs, 0) AS nb_chevauchements, s.nb_invalides
FROM s LEFT JOIN o USING (type_energie)
"""

RATING_SHARE_POOLED_SQL = f"""
WITH e AS ({ENRICH_READINGS_SQL}),
t AS (SELECT classe_energetique, sum(consommation_clean) AS consommation_totale FROM e GROUP BY ALL)
SELECT *, CASE WHEN sum(consommation_totale) OVER () <> 0
  THEN consommation_totale / sum(consommation_totale) OVER () * 100 END AS part_pct
FROM t
"""

RATING_MEAN_POOLED_SQL = f"""
WITH e AS ({ENRICH_READINGS_SQL})
SELECT classe_energetique, avg(consommation_clean) AS consommation_moyenne, count(*) AS nb_lectures,
  count(DISTINCT batiment_id) AS nb_batiments
FROM e GROUP BY ALL
"""


def _pooled_rank(value: str, order: str, where: str = "TRUE") -> str:
    return f"""
WITH e AS ({ENRICH_READINGS_SQL}),
t AS (SELECT batiment_id, {value} FROM e WHERE {where} GROUP BY batiment_id)
SELECT CAST(row_number() OVER (ORDER BY {order}, batiment_id) AS INTEGER) AS rang, * FROM t QUALIFY rang <= 5
"""


TOP_CONSUMERS_POOLED_SQL = _pooled_rank("sum(consommation_clean) AS consommation_totale", "consommation_totale DESC")
BOTTOM_CONSUMERS_POOLED_SQL = _pooled_rank("sum(consommation_clean) AS consommation_totale", "consommation_totale")
TOP_INTENSITY_POOLED_SQL = _pooled_rank(
    "sum(consommation_clean) / max(surface_m2) AS intensite", "intensite DESC", "surface_m2 <> 0"
)

HOUR_WEEKDAY_MATRIX_POOLED_SQL = f"""
WITH e AS ({ENRICH_READINGS_SQL})
SELECT CAST(h AS INTEGER) AS hour,
  {", ".join(f"avg(e.consommation_clean) FILTER (WHERE isodow(e.timestamp_parsed) = {i + 1}) AS {d}" for i, d in enumerate(("lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi", "dimanche")))}
FROM range(24) r(h) LEFT JOIN e ON e.hour = r.h GROUP BY h
"""

"""Reference SQL (DuckDB dialect) for rejected readings, repaired series and
changes over time, over the same views as ``reference_sql``."""

from meterlens.plans.reference_sql import (
    _MODEL_ROWS,
    _PARSED_READINGS,
    BUILDING_COSTS_SQL,
    CLEAN_READINGS_SQL,
    CLEAN_WEATHER_SQL,
    ENRICH_READINGS_SQL,
    EXPECTED_CONSUMPTION_MODEL_SQL,
    INACTIVE_BUILDINGS_SQL,
    PEER_OUTLIERS_SQL,
    WEATHER_ADJUSTED_ANOMALIES_SQL,
)

REJECTED_READINGS_SQL = f"""
WITH judged AS (
  SELECT *, CASE
    WHEN timestamp_parsed IS NULL THEN 'horodatage_invalide'
    WHEN consommation_clean IS NULL THEN 'valeur_non_numerique'
    WHEN consommation_clean < 0 THEN 'valeur_negative'
    WHEN consommation_clean >= 10000 THEN 'valeur_aberrante' END AS rule
  FROM ({_PARSED_READINGS})),
copies AS (
  SELECT *, row_number() OVER (
    PARTITION BY batiment_id, timestamp_parsed, type_energie, rule
    ORDER BY consommation_clean, "timestamp", consommation, unite, recu_a) AS copy
  FROM judged)
SELECT batiment_id, "timestamp", type_energie, consommation, unite, recu_a, coalesce(rule, 'doublon') AS motif
FROM copies WHERE rule IS NOT NULL OR copy > 1
"""

COMPLETE_HOURLY_READINGS_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_READINGS_SQL}) SEMI JOIN batiments USING (batiment_id)),
measured AS (
  SELECT batiment_id, type_energie, date_trunc('hour', timestamp_parsed) AS heure, sum(consommation_clean) AS v
  FROM c GROUP BY ALL),
spans AS (SELECT batiment_id, type_energie, min(heure) AS a, max(heure) AS b FROM measured GROUP BY ALL),
hours AS (SELECT batiment_id, type_energie, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS heure FROM spans),
slots AS (SELECT *, dayofweek(heure) AS d, hour(heure) AS h FROM hours LEFT JOIN measured USING (batiment_id, type_energie, heure)),
near AS (
  SELECT *,
    last_value(v IGNORE NULLS) OVER (PARTITION BY batiment_id, type_energie, d, h ORDER BY heure) AS before,
    last_value(v IGNORE NULLS) OVER (PARTITION BY batiment_id, type_energie, d, h ORDER BY heure DESC) AS after,
    last_value(v IGNORE NULLS) OVER (PARTITION BY batiment_id, type_energie ORDER BY heure) AS y0,
    last_value(v IGNORE NULLS) OVER (PARTITION BY batiment_id, type_energie ORDER BY heure DESC) AS y1,
    last_value(CASE WHEN v IS NOT NULL THEN epoch(heure) END IGNORE NULLS) OVER (PARTITION BY batiment_id, type_energie ORDER BY heure) AS x0,
    last_value(CASE WHEN v IS NOT NULL THEN epoch(heure) END IGNORE NULLS) OVER (PARTITION BY batiment_id, type_energie ORDER BY heure DESC) AS x1
  FROM slots)
SELECT batiment_id, type_energie, heure,
  coalesce(v, (before + after) / 2, before, after, y0 + (y1 - y0) * (epoch(heure) - x0) / (x1 - x0)) AS consommation,
  CASE WHEN v IS NOT NULL THEN 'mesure' WHEN coalesce(before, after) IS NOT NULL THEN 'semblable' ELSE 'interpolation' END AS origine
FROM near
"""

STUCK_METERS_SQL = f"""
WITH marked AS (
  SELECT *, CASE WHEN lag(consommation_clean) OVER w = consommation_clean
      AND timestamp_parsed - lag(timestamp_parsed) OVER w <= INTERVAL 1 HOUR THEN 0 ELSE 1 END AS starts
  FROM ({CLEAN_READINGS_SQL})
  WINDOW w AS (PARTITION BY batiment_id, type_energie ORDER BY timestamp_parsed)),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY batiment_id, type_energie ORDER BY timestamp_parsed) AS run FROM marked)
SELECT batiment_id, type_energie, min(timestamp_parsed) AS debut, max(timestamp_parsed) AS fin,
  count(*) AS nb_lectures, min(consommation_clean) AS valeur
FROM runs GROUP BY batiment_id, type_energie, run
HAVING max(timestamp_parsed) - min(timestamp_parsed) >= INTERVAL 2 HOUR
"""

CONSUMPTION_SHIFTS_SQL = f"""
WITH m AS (SELECT * FROM ({EXPECTED_CONSUMPTION_MODEL_SQL}) WHERE coef_temperature IS NOT NULL AND ecart_type_residu > 0),
daily AS (
  SELECT batiment_id, type_energie, CAST(timestamp_parsed AS DATE) AS day,
    avg(y - m.constante - m.coef_temperature * t - m.coef_ouvre * o) AS v
  FROM ({_MODEL_ROWS}) JOIN m USING (batiment_id, type_energie) GROUP BY ALL),
splits AS (
  SELECT a.batiment_id, a.type_energie, a.day AS date_rupture,
    count(*) FILTER (WHERE b.day < a.day) AS k, count(*) FILTER (WHERE b.day >= a.day) AS l,
    avg(b.v) FILTER (WHERE b.day < a.day) AS niveau_avant, avg(b.v) FILTER (WHERE b.day >= a.day) AS niveau_apres,
    var_pop(b.v) * count(*) AS squares
  FROM daily a JOIN daily b USING (batiment_id, type_energie) GROUP BY ALL),
best AS (
  SELECT *, k * l / (k + l) * (niveau_apres - niveau_avant) ** 2 AS explained,
    row_number() OVER (PARTITION BY batiment_id, type_energie ORDER BY k * l / (k + l) * (niveau_apres - niveau_avant) ** 2 DESC, date_rupture) AS rang
  FROM splits WHERE k >= 7 AND l >= 7)
SELECT batiment_id, type_energie, date_rupture, niveau_avant, niveau_apres, niveau_apres - niveau_avant AS ecart,
  CASE WHEN squares > 0 THEN explained / squares END AS part_expliquee
FROM best WHERE rang = 1
"""

WEATHER_ADJUSTED_SAVINGS_SQL = f"""
WITH r AS (
  SELECT batiment_id, type_energie, year, consommation_clean AS y, temperature_c AS t, tarif_unitaire AS price,
    CASE WHEN weekday BETWEEN 0 AND 4 AND hour BETWEEN 8 AND 18 THEN 1.0 ELSE 0.0 END AS o
  FROM ({ENRICH_READINGS_SQL}) WHERE temperature_c IS NOT NULL),
m AS ({EXPECTED_CONSUMPTION_MODEL_SQL.replace(f"({_MODEL_ROWS})", "(SELECT * FROM r WHERE year = 2023)")}),
e AS (
  SELECT r.*, coalesce(m.n, 0) AS n, m.constante + m.coef_temperature * t + m.coef_ouvre * o AS expected
  FROM r LEFT JOIN m USING (batiment_id, type_energie) WHERE year = 2024)
SELECT batiment_id, type_energie, max(n) AS n_2023, count(*) AS n_2024, sum(y) AS consommation_2024, sum(expected) AS attendue_2024,
  sum(expected) - sum(y) AS economie, CASE WHEN sum(expected) > 0 THEN (sum(expected) - sum(y)) / sum(expected) * 100 END AS economie_pct,
  sum((expected - y) * price) AS economie_cout
FROM e GROUP BY ALL
"""

CORRECTIVE_ACTIONS_SQL = f"""
WITH found AS (
  SELECT batiment_id, 'compteur' AS action, CAST(count(*) AS DOUBLE) AS mesure FROM ({INACTIVE_BUILDINGS_SQL}) GROUP BY batiment_id
  UNION ALL SELECT batiment_id, 'audit', max(ratio) FROM ({PEER_OUTLIERS_SQL}) GROUP BY batiment_id
  UNION ALL SELECT batiment_id, 'releves', count(*) FROM ({WEATHER_ADJUSTED_ANOMALIES_SQL}) GROUP BY batiment_id)
SELECT dense_rank() OVER (ORDER BY cout_total DESC NULLS LAST, batiment_id) AS rang, batiment_id, nom, commune, action, mesure, cout_total
FROM batiments JOIN found USING (batiment_id) LEFT JOIN ({BUILDING_COSTS_SQL}) USING (batiment_id)
"""

WEATHER_RESPONSE_LAG_SQL = f"""
WITH gas AS (
  SELECT batiment_id, commune, date_trunc('hour', timestamp_parsed) AS h, sum(consommation_clean) AS g
  FROM ({CLEAN_READINGS_SQL}) WHERE type_energie = 'gaz' AND commune IS NOT NULL GROUP BY ALL),
lagged AS (
  SELECT batiment_id, h, g, k, temperature_c AS t, count(temperature_c) OVER (PARTITION BY batiment_id, h) AS known
  FROM gas CROSS JOIN range(13) AS lags(k)
  JOIN ({CLEAN_WEATHER_SQL}) w ON w.commune = gas.commune AND w."timestamp" = h - to_hours(CAST(k AS INTEGER))),
rest AS (
  SELECT batiment_id, k, g - avg(g) OVER w AS g, t - avg(t) OVER w AS t
  FROM lagged WHERE known = 13 WINDOW w AS (PARTITION BY batiment_id, k, hour(h))),
r AS (
  SELECT batiment_id, k, count(*) AS n, CASE WHEN sum(g * g) > 1e-12 AND sum(t * t) > 1e-12 THEN sum(g * t) / sqrt(sum(g * g) * sum(t * t)) END AS r
  FROM rest GROUP BY ALL),
lowest AS (SELECT *, min(r) OVER (PARTITION BY batiment_id) AS low FROM r)
SELECT batiment_id, max(n) AS nb_heures, CAST(min(k) FILTER (WHERE r <= low + 1e-9) AS INTEGER) AS decalage_h,
  arg_min(r, k) FILTER (WHERE r <= low + 1e-9) AS correlation, max(r) FILTER (WHERE k = 0) AS correlation_immediate
FROM lowest GROUP BY batiment_id
"""

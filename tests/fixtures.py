"""Small hand-built tables with known answers.

Every row is made up for the tests; the values are chosen so that each
cleaning rule, tie-break and boundary is exercised.
"""

from __future__ import annotations

import datetime as dt

from meterlens import schemas

BUILDINGS = [
    ("BAT0001", "Ecole Paris 1", "ecole", "Paris", 1000, 1975, "F", 200),
    ("BAT0002", "Ecole Lyon 2", "ecole", "Lyon", 2000, 2015, "B", 100),
    ("BAT0003", "Piscine Lyon 3", "piscine", "Lyon", 2500, 1995, "D", 250),
]

_T0 = dt.datetime(2024, 3, 1, 0, 0, 0)

# batiment_id, timestamp, type_energie, consommation, unite
_READINGS = [
    ("BAT0001", "2023-03-04 08:00:00", "gaz", "100.00", "kWh"),
    ("BAT0001", "04/03/2023 09:00", "gaz", "120,50", "kWh"),
    ("BAT0001", "03/04/2023 10:00:00", "gaz", "79.50", "kWh"),
    ("BAT0001", "2023-03-04T08:00:00", "gaz", "100.00", "kWh"),
    ("BAT0001", "2023-03-04 08:00:00", "gaz", "100.00", "kWh"),
    ("BAT0002", "2023-06-30 23:00:00", "electricite", "50.00", "kWh"),
    ("BAT0002", "2023-07-01 00:00:00", "electricite", "50.00", "kWh"),
    ("BAT0003", "2024-02-29 12:00:00", "eau", "0.00", "m3"),
    ("BAT0003", "2024-02-29 13:00:00", "gaz", "2500.00", "kWh"),
    ("BAT0003", "2024-02-29 14:00:00", "gaz", "10000.00", "kWh"),
    ("BAT0003", "2024-02-29 15:00:00", "gaz", "20000.00", "kWh"),
    ("BAT0003", "2024-02-29 16:00:00", "gaz", "-5,00", "kWh"),
    ("BAT0003", "2024-02-29 17:00:00", "gaz", "erreur", "kWh"),
    ("BAT0003", "2024-02-29 18:00:00", "gaz", None, "kWh"),
    ("BAT0003", "31/02/2024 08:00", "gaz", "10.00", "kWh"),
    ("BAT9999", "2025-01-01 00:00:00", "eau", "1.00", "m3"),
]
READINGS = [(*r, _T0 + dt.timedelta(hours=i)) for i, r in enumerate(_READINGS)]

# commune, timestamp, temperature_c, humidite_pct, rayonnement_solaire_wm2, vitesse_vent_kmh, precipitation_mm
WEATHER = [
    ("Paris", "2023-03-04T12:00:00", "12.0", "60.0", "400.0", "5.0", "0.0"),
    ("Paris", "2023-03-04 07:00:00", "NA", "80.0", "10.0", "5.0", None),
    ("Lyon", "2023-03-04 09:00:00", "50.0", "40.0", "100.0", "5.0", "9.0"),
    ("Paris", "03/04/2023 09:00:00", "80.0", "70.0", "-20.0", "5.0", None),
    ("Paris", "2023-03-04 13:00:00", None, "55.0", "420.0", "5.0", None),
    ("Paris", "04/03/2023 08:00", "4,0", "120.0", "50.0", "5.0", "1.5"),
]

TARIFFS = [
    (dt.date(2023, 1, 1), dt.date(2023, 6, 30), "electricite", 0.18),
    (dt.date(2023, 7, 1), dt.date(2023, 12, 31), "electricite", 0.20),
    (dt.date(2024, 1, 1), dt.date(2024, 6, 30), "electricite", 0.21),
    (dt.date(2024, 7, 1), dt.date(2024, 12, 31), "electricite", 0.22),
    (dt.date(2023, 1, 1), dt.date(2023, 6, 30), "gaz", 0.09),
    (dt.date(2023, 7, 1), dt.date(2023, 12, 31), "gaz", 0.10),
    (dt.date(2024, 1, 1), dt.date(2024, 6, 30), "gaz", 0.11),
    (dt.date(2024, 7, 1), dt.date(2024, 12, 31), "gaz", 0.12),
    (dt.date(2023, 1, 1), dt.date(2023, 12, 31), "eau", 3.50),
    (dt.date(2024, 1, 1), dt.date(2024, 12, 31), "eau", 3.75),
]


def frames(spark):
    return (
        spark.createDataFrame(READINGS, schemas.RAW_READINGS),
        spark.createDataFrame(BUILDINGS, schemas.BUILDINGS),
        spark.createDataFrame(WEATHER, schemas.RAW_WEATHER),
        spark.createDataFrame(TARIFFS, schemas.TARIFFS),
    )

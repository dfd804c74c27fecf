"""Declared schemas and fixed vocabularies of the metering data contract.

Column names follow the French data contract of the metering platform;
functions are named in English.  Raw feeds are declared as text so that no
row is lost to type inference: parsing is an explicit, audited step.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw meter readings, as received: five text columns and the arrival time.
RAW_READINGS = StructType(
    [
        StructField("batiment_id", StringType()),
        StructField("timestamp", StringType()),
        StructField("type_energie", StringType()),
        StructField("consommation", StringType()),
        StructField("unite", StringType()),
        StructField("recu_a", TimestampType()),
    ]
)

# The same feed when delivered as CSV: everything is text.
RAW_READINGS_TEXT = StructType(
    [StructField(f.name, StringType()) for f in RAW_READINGS.fields]
)

BUILDINGS = StructType(
    [
        StructField("batiment_id", StringType()),
        StructField("nom", StringType()),
        StructField("type", StringType()),
        StructField("commune", StringType()),
        StructField("surface_m2", IntegerType()),
        StructField("annee_construction", IntegerType()),
        StructField("classe_energetique", StringType()),
        StructField("nb_occupants_moyen", IntegerType()),
    ]
)

# Raw hourly weather per commune; every measure is text as stations send it.
WEATHER_MEASURES = (
    "temperature_c",
    "humidite_pct",
    "rayonnement_solaire_wm2",
    "vitesse_vent_kmh",
    "precipitation_mm",
)
RAW_WEATHER = StructType(
    [StructField("commune", StringType()), StructField("timestamp", StringType())]
    + [StructField(m, StringType()) for m in WEATHER_MEASURES]
)

TARIFFS = StructType(
    [
        StructField("date_debut", DateType()),
        StructField("date_fin", DateType()),
        StructField("type_energie", StringType()),
        StructField("tarif_unitaire", DoubleType()),
    ]
)

# Energy types of the contract, in the order used for pivots and matrices.
ENERGIES = ("eau", "electricite", "gaz")

# Column order of a clean reading.
CLEAN_READING_COLUMNS = (
    "batiment_id",
    "timestamp",
    "type_energie",
    "consommation",
    "unite",
    "timestamp_parsed",
    "consommation_clean",
    "date",
    "hour",
    "year",
    "month",
    "commune",
)

# The key that identifies one reading.
READING_KEY = ("batiment_id", "timestamp_parsed", "type_energie")

# Building attributes added by enrichment.
BUILDING_ATTRIBUTES = (
    "nom",
    "type",
    "surface_m2",
    "annee_construction",
    "classe_energetique",
    "nb_occupants_moyen",
)

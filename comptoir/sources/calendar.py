"""Calendar dimension: one row per day between two bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default bounds of the shared calendar.
CALENDAR_START = "2025-12-01"
CALENDAR_END = "2026-09-30"


def calendar_dimension(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Days from ``start`` to ``end`` with year, month, quarter and ISO weekday.

    Generated from one row with ``sequence`` + ``explode``; month names are
    English full names without padding.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date_jour")
    )
    dow = F.weekday("date_jour") + 1
    return days.select(
        "date_jour",
        F.year("date_jour").alias("annee"),
        F.month("date_jour").alias("mois"),
        F.date_format("date_jour", "MMMM").alias("nom_mois"),
        F.quarter("date_jour").alias("trimestre"),
        dow.alias("jour_semaine"),
        (dow >= 6).alias("est_weekend"),
        F.date_format("date_jour", "yyyy-MM").alias("annee_mois"),
        F.date_format("date_jour", "MMM").alias("mois_court"),
    )

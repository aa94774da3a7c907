"""Readings usable for detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcheck.functions import nan_to_null


def clean_readings(readings: DataFrame) -> DataFrame:
    """Rows with a reading time; NaN energy becomes null; nothing is deduplicated.

    Resends and corrections of one ``(node, ts)`` all stay, because the detectors
    and the totals count every delivered row.
    """
    return readings.where(F.col("ts").isNotNull()).select(
        "seq", "node", "ts", nan_to_null("kwh").alias("kwh")
    )


CLEAN_READINGS_SQL = """
select seq, node, ts, case when isnan(kwh) then null else kwh end as kwh
from meter_readings
where ts is not null
"""

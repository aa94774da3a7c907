"""Repeated deliveries of one meter and time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_readings(clean: DataFrame) -> DataFrame:
    """``(node, ts)`` pairs carried by two or more rows, and whether copies disagree.

    The key is the pair, not the meter, so a hot meter spreads over many keys.
    """
    return (
        clean.groupBy("node", "ts")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("kwh").alias("distinct_kwh"),
            F.max(F.col("kwh").isNull()).alias("has_null"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .where(F.col("copies") >= 2)
    )


DUPLICATE_READINGS_SQL = """
with c as (select seq, node, ts, case when isnan(kwh) then null else kwh end as kwh
           from meter_readings where ts is not null)
select node, ts, count(*) as copies, count(distinct kwh) as distinct_kwh,
       bool_or(kwh is null) as has_null, min(seq) as first_seq, max(seq) as last_seq
from c group by node, ts having count(*) >= 2
"""

"""Forecast hourly traffic from its daily seasonality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netsluice.functions.times import EPOCH, HOUR, SECOND, as_utc, bucket_number


def forecast_hourly(
    flows: DataFrame, cutoff: datetime, hours: int = 48, history_days: int = 12
) -> DataFrame:
    """Return forecast and actual bytes for each of the `hours` starting at `cutoff`.

    Each forecast is the median for the same hour of day over the `history_days` before the
    cutoff, with hours without traffic counted as 0. The median captures recurring patterns, such
    as nightly backups, and is robust to one-off spikes.
    """
    cutoff = as_utc(cutoff)
    cutoff_hour, remainder = divmod(cutoff - EPOCH, HOUR)
    if remainder or hours < 1 or history_days < 1:
        raise ValueError(
            "cutoff must be a whole hour, and hours and history_days at least 1"
        )
    history_hours = 24 * history_days
    actuals = (
        flows.filter(
            (F.col("ts") >= cutoff - history_hours * HOUR)
            & (F.col("ts") < cutoff + hours * HOUR)
        )
        .groupBy(bucket_number("ts", HOUR).alias("hour"))
        .agg(F.sum("bytes").alias("actual_bytes"))
    )
    calendar = flows.sparkSession.range(
        cutoff_hour - history_hours, cutoff_hour + hours, numPartitions=1
    ).toDF("hour")
    historical_bytes = F.when(F.col("hour") < cutoff_hour, F.col("actual_bytes"))
    by_hour_of_day = Window.partitionBy(F.pmod("hour", F.lit(24)))
    hour_start = F.timestamp_seconds(F.col("hour") * (HOUR // SECOND)).alias(
        "hour_start"
    )
    return (
        calendar.join(actuals, "hour", "left")
        .fillna(0)
        .withColumn("forecast_bytes", F.median(historical_bytes).over(by_hour_of_day))
        .filter(F.col("hour") >= cutoff_hour)
        .select(hour_start, "forecast_bytes", "actual_bytes")
    )

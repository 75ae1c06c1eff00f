"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def utc_date(c: Column, spark: SparkSession) -> Column:
    """The UTC calendar date of a timestamp, whatever ``spark.sql.session.timeZone`` is."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return F.to_date(F.to_utc_timestamp(c, tz))

"""Use the result of a SQL query over registered tables as a job's input."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, tables: Mapping[str, DataFrame], query: str,
               args: Mapping[str, Any] | None = None) -> DataFrame:
    """Register ``tables`` as temporary views and run ``query`` with named parameters.

    The query is planned by Catalyst together with whatever the caller does
    next, so its filters and projections reach the scans of the tables.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(args or {}))


# Trips, income and mean fare of every vendor and day with at least :least trips.
DAILY_INCOME_QUERY = """
SELECT vendor_id, CAST(pickup_datetime AS DATE) AS day, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS income, avg(fare_amount) AS mean_fare
FROM (SELECT DISTINCT * FROM taxi_trips)
GROUP BY vendor_id, day
HAVING count(*) >= :least
"""

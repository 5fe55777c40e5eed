"""The fill measures: job counts by status and mean time to fill."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FILL_MEASURE_COLUMNS = (
    "n_jobs",
    "n_open",
    "n_closed",
    "n_missing_open_date",
    "avg_time_to_fill_days",
    "avg_duration_days",
)


def fill_measures() -> list[Column]:
    """Aggregates over fact rows.

    Jobs without an open date count from 1900-01-01, so they are left out of
    the mean time to fill; ``avg_duration_days`` averages completed spans.
    """
    dated = F.col("open_date_id").isNotNull()
    return [
        F.count(F.lit(1)).alias("n_jobs"),
        F.count(F.when(F.col("job_status") == "Open", 1)).alias("n_open"),
        F.count(F.when(F.col("job_status") == "Closed", 1)).alias("n_closed"),
        F.count(F.when(~dated, 1)).alias("n_missing_open_date"),
        F.avg(F.when(dated, F.col("time_to_fill_days"))).alias("avg_time_to_fill_days"),
        F.avg("duration_days").alias("avg_duration_days"),
    ]

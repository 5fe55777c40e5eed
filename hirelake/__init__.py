"""hirelake: a Spark-native job-posting warehouse.

Landed job-board payloads and a CSV history export are cleaned, merged and
modelled as bronze, silver and gold tables (a job fact with title, company,
department, location and calendar dimensions), then summarised into hiring
metrics, data-quality checks and audits. Every step is a DataFrame
transformation on Spark's built-in functions, so it runs the same way on a
laptop and on a large cluster.
"""

from hirelake.config import RunParams, prepare_session

__all__ = ["RunParams", "prepare_session"]

"""Data-quality tests, profiles and quarantines of the daily load.

Entry points take ``(spark, data_dir)``. Quarantine jobs store the rejected
records as tables in the ``quarantine`` layer so they can be fixed and
replayed, and return them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.config import RunParams, prepare_session, warehouse_root
from hirelake.functions.dates import parse_timestamp
from hirelake.functions.text import clean_job_id, python_title, sql_initcap
from hirelake.operators.joins import bounded_broadcast
from hirelake.operators.lineage import staged
from hirelake.operators.quality import check_not_null as not_null_rows
from hirelake.operators.quality import check_unique as repeated_values
from hirelake.operators.quality import test_results
from hirelake.plans.ingest import clean_history_rows, merge_bronze, silver_jobs
from hirelake.plans.star import build_star
from hirelake.plans.warehouse import DEFAULT, _current_jobs, bronze_rows, build_warehouse, history_scan, star
from hirelake.schemas import BRONZE, HISTORY_FIELDS, SILVER, conform
from hirelake.sources.feed import is_valid, parse_payloads, payload_summary
from hirelake.sources.store import layer_path, materialize_table
from hirelake.sources.tables import read_feed_payloads, read_landed_jobs, read_table


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed bronze rows without a job id; the test passes when none come back."""
    prepare_session(spark)
    return not_null_rows(read_landed_jobs(spark, data_dir), "job_id")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed job ids held by more than one row, with their row counts."""
    prepare_session(spark)
    return repeated_values(read_landed_jobs(spark, data_dir), "job_id", "n_rows")


# The warehouse's declared tests: table, column and tests run on it.
DECLARED_TESTS = (
    ("bronze", "jobs_raw", "job_id", ("not_null",)),
    ("silver", "jobs_silver", "job_id", ("not_null", "unique")),
    ("gold", "fact_jobs", "job_id", ("not_null", "unique")),
    ("gold", "dim_company", "company_id", ("not_null", "unique")),
    ("gold", "dim_department", "dept_id", ("not_null", "unique")),
    ("gold", "dim_location", "loc_id", ("not_null", "unique")),
    ("gold", "dim_title", "title_id", ("not_null", "unique")),
    ("gold", "dim_date", "date_id", ("not_null", "unique")),
)


def quality_report(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT, root: str | None = None) -> DataFrame:
    """Build the warehouse, then run every declared test on the stored tables.

    Failing tests are reported, never raised; each table is read once, with
    one grouped pass serving both of its tests.
    """
    build_warehouse(spark, data_dir, params, root)
    return declared_results(spark, root or warehouse_root(spark))


def declared_results(spark: SparkSession, root: str) -> DataFrame:
    """One row per declared test with its failures in the tables under ``root``."""
    results = None
    for layer, name, column, tests in DECLARED_TESTS:
        table = spark.read.parquet(layer_path(root, layer, name)).select(column)
        part = test_results(table, f"{layer}.{name}", column, tests)
        results = part if results is None else results.unionByName(part)
    return results


def column_profile(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Nulls, distinct values and text lengths of every bronze column."""
    return profile_columns(staged(conform(bronze_rows(spark, data_dir, params), BRONZE), "profiled-bronze"))


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column of ``df``. Each column is read and grouped on its own:
    one aggregate over all columns would hold a row as wide as the table for
    every distinct value of each, in the memory of its tasks."""
    profiles = [_column_profile(df, f.name, f.dataType.simpleString() == "string") for f in df.schema.fields]
    return reduce(DataFrame.unionByName, profiles)


def _column_profile(df: DataFrame, column: str, is_text: bool) -> DataFrame:
    length = F.length(column) if is_text else F.lit(None).cast("int")
    values = df.groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
    return values.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("__n"))), F.lit(0)).alias("n_null"),
        F.count(column).alias("n_distinct"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
    ).select(F.lit(column).alias("column_name"), "*")


def stage_row_counts(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Rows per stage of the daily load, for the run log. Each stage is built
    once, from the stored rows of the one before."""
    prepare_session(spark)
    current = staged(_current_jobs(spark, data_dir, params), "current-jobs")
    cleaned = staged(clean_history_rows(history_scan(spark, data_dir), params), "clean-history")
    bronze = staged(merge_bronze(current, cleaned), "bronze")
    s = build_star(conform(silver_jobs(bronze, params), SILVER), params)
    stages = [
        ("feed_fetched", current),
        ("history_raw", read_table(spark, data_dir, "history_rows")),
        ("history_cleaned", cleaned),
        ("bronze", bronze),
        ("silver", s.silver),
        ("fact", s.fact),
    ]
    out = None
    for stage, df in stages:
        part = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(stage).alias("stage"), "n_rows")
        out = part if out is None else out.unionByName(part)
    return out


def lookup_misses(spark: SparkSession, data_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Department and location values whose fact rows get no dimension key.

    Those lookups match the stored text exactly, so a miss is a raw value
    that is not itself a dimension name: an anti join of the per-value counts
    with the dimension, without touching the fact.
    """
    s = star(spark, data_dir, params)
    out = None
    for field, key in (("department", "department"), ("location", "location")):
        d = s.dims[key]
        counts = s.silver.where(F.col(field).isNotNull()).groupBy(field).agg(F.count(F.lit(1)).alias("n_jobs"))
        names = bounded_broadcast(d.table.select(F.col(d.name_col).alias(field)), d.n_rows, params.max_broadcast_rows)
        missed = counts.join(names, field, "left_anti").select(
            F.lit(field).alias("field"),
            F.col(field).alias("raw_value"),
            sql_initcap(F.col(field)).alias("normalized"),
            "n_jobs",
        )
        out = missed if out is None else out.unionByName(missed)
    return out


def _cleaned_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_scan(spark, data_dir).withColumn("job_id", clean_job_id("job_id"))


def duplicate_history_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """History job ids written on more than one line, and whether the lines disagree."""
    lines = _cleaned_ids(spark, data_dir).where(F.col("job_id").isNotNull())
    others = [c for c in HISTORY_FIELDS if c != "job_id"]
    incomplete = F.col("title").isNull() | F.col("department").isNull() | F.col("location").isNull()
    out = lines.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(F.struct(*others)).alias("n_versions"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.min_by(incomplete, "line_no").alias("first_incomplete"),
    )
    return out.where(F.col("n_lines") >= 2).withColumn("n_versions", F.col("n_versions").cast("long"))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings per standard department, location, title or company name."""
    scan = history_scan(spark, data_dir)
    standards = {
        "department": python_title,
        "location": python_title,
        "title": sql_initcap,
        "company_name": sql_initcap,
    }
    out = None
    for field, rule in standards.items():
        counts = scan.where(F.col(field).isNotNull()).groupBy(F.col(field).alias("raw_value")).agg(
            F.count(F.lit(1)).alias("n_lines")
        )
        part = counts.select(F.lit(field).alias("field"), "raw_value", rule(F.col("raw_value")).alias("standard"), "n_lines")
        out = part if out is None else out.unionByName(part)
    w = Window.partitionBy("field", "standard")
    return out.withColumn("n_variants", F.count(F.lit(1)).over(w).cast("long"))


def unparseable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """History date text that fails every accepted format, by field and text."""
    scan = history_scan(spark, data_dir)
    values = scan.select(
        "line_no",
        F.explode(
            F.array(
                F.struct(F.lit("open_date").alias("field"), F.col("open_date").alias("raw_value")),
                F.struct(F.lit("close_date").alias("field"), F.col("close_date").alias("raw_value")),
            )
        ).alias("v"),
    ).select("line_no", "v.*")
    bad = values.where(F.col("raw_value").isNotNull() & parse_timestamp("raw_value").isNull())
    return bad.groupBy("field", "raw_value").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line_no")
    )


def history_rejections(scan: DataFrame) -> DataFrame:
    """Every history line the cleaning discards, with the reason.

    The first line per cleaned id comes from a grouped minimum, reduced
    map-side. Lines with an id join back to it on the id, with AQE splitting
    a hot id. All NULL-id lines count as one id; their first line is a scalar
    minimum, so that group never lands in one join partition.
    """
    typed = scan.withColumn("job_id", clean_job_id("job_id"))
    with_id = typed.where(F.col("job_id").isNotNull())
    firsts = with_id.groupBy("job_id").agg(F.min("line_no").alias("kept_line_no"))
    no_id = typed.where(F.col("job_id").isNull())
    first_no_id = no_id.select(F.min("line_no")).scalar()
    lines = with_id.join(firsts, "job_id").unionByName(no_id.withColumn("kept_line_no", first_no_id))
    missing = F.col("title").isNull() | F.col("department").isNull() | F.col("location").isNull()
    duplicate = F.col("line_no") != F.col("kept_line_no")
    return lines.where(duplicate | missing).select(
        "line_no",
        "job_id",
        F.when(duplicate, F.lit("duplicate_id")).otherwise(F.lit("missing_field")).alias("reason"),
        F.when(duplicate, F.col("kept_line_no")).alias("kept_line_no"),
    )


def history_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the discarded history lines in ``quarantine.history_lines``."""
    return materialize_table(history_rejections(history_scan(spark, data_dir)), "quarantine", "history_lines", root)


def feed_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store payloads that yield no job rows, with the first failed test, in
    ``quarantine.feed_payloads``."""
    prepare_session(spark)
    summary = payload_summary(parse_payloads(read_feed_payloads(spark, data_dir)))
    rejected = summary.where(F.col("reason").isNotNull()).select(
        "payload_id", "board_id", "fetched_at", "http_status", "reason", "body_length"
    )
    return materialize_table(rejected, "quarantine", "feed_payloads", root)


def payload_job_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payload: parsed or not, job elements, distinct ids, declared total, landings."""
    prepare_session(spark)
    summary = payload_summary(parse_payloads(read_feed_payloads(spark, data_dir)))
    parsed = is_valid()
    return summary.select(
        "payload_id",
        "board_id",
        "fetched_at",
        "http_status",
        parsed.alias("parsed"),
        F.when(parsed, F.col("n_jobs")).otherwise(F.lit(0)).cast("long").alias("n_jobs"),
        F.when(parsed, F.col("n_distinct_ids")).otherwise(F.lit(0)).cast("long").alias("n_distinct_ids"),
        F.when(parsed, F.col("declared_total")).alias("declared_total"),
        "n_landings",
    )


def _json_type(v) -> F.Column:
    t = F.schema_of_variant(v)
    return (
        F.when(F.is_variant_null(v), F.lit(None).cast("string"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence, nulls and JSON types of every top-level key of feed job objects."""
    prepare_session(spark)
    parsed = parse_payloads(read_feed_payloads(spark, data_dir))
    elements = parsed.select("payload_id", F.posexplode_outer("jobs").alias("position", "element")).where(
        F.col("position").isNotNull()
    )
    keys = elements.select(
        "payload_id",
        "position",
        F.explode_outer(F.try_variant_get("element", "$", "map<string,variant>")).alias("field", "value"),
    )
    typed = keys.select(
        "payload_id",
        "position",
        "field",
        F.is_variant_null("value").alias("is_null"),
        _json_type(F.col("value")).alias("json_type"),
    ).dropDuplicates(["payload_id", "position", "field"])
    n_elements = typed.select(F.count_distinct("payload_id", "position")).scalar()
    profile = typed.where(F.col("field").isNotNull()).groupBy("field").agg(
        F.count(F.lit(1)).alias("n_present"),
        F.count(F.when(F.col("is_null"), 1)).alias("n_null"),
        F.array_sort(F.collect_set("json_type")).alias("json_types"),
    )
    return profile.select("field", "n_present", "n_null", n_elements.cast("long").alias("n_elements"), "json_types")



"""Declared table schemas: every stored table has an explicit StructType."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


HISTORY_FIELDS = (
    "job_id",
    "internal_job_id",
    "absolute_url",
    "title",
    "department",
    "location",
    "company_name",
    "open_date",
    "close_date",
    "employment_type",
)

HISTORY_SCAN = _struct(("line_no", LongType()), *[(c, StringType()) for c in HISTORY_FIELDS])

CLEAN_HISTORY = _struct(
    ("line_no", LongType()),
    ("job_id", StringType()),
    ("internal_job_id", StringType()),
    ("absolute_url", StringType()),
    ("title", StringType()),
    ("department", StringType()),
    ("location", StringType()),
    ("company_name", StringType()),
    ("open_date", TimestampNTZType()),
    ("close_date", TimestampNTZType()),
    ("ingested_at", TimestampNTZType()),
)

BRONZE = _struct(
    ("job_id", StringType()),
    ("internal_job_id", DoubleType()),
    ("absolute_url", StringType()),
    ("title", StringType()),
    ("department", StringType()),
    ("location", StringType()),
    ("company_name", StringType()),
    ("open_date", TimestampNTZType()),
    ("close_date", TimestampNTZType()),
    ("ingested_at", TimestampNTZType()),
)
BRONZE_COLUMNS = tuple(f.name for f in BRONZE.fields)
BRONZE_TEXT_COLUMNS = tuple(f.name for f in BRONZE.fields if isinstance(f.dataType, StringType))

SILVER = StructType(
    BRONZE.fields
    + [
        StructField("time_to_fill_days", DoubleType(), True),
        StructField("is_open_date_missing", BooleanType(), True),
    ]
)

CURRENT_JOBS = StructType(
    BRONZE.fields
    + [StructField("payload_id", LongType(), True), StructField("position", IntegerType(), True)]
)

# Fields of one job object of the listing API, as the warehouse reads them.
# Every field is optional; absent and null both read as NULL.
FEED_JOB = _struct(
    ("id", LongType()),
    ("internal_job_id", LongType()),
    ("absolute_url", StringType()),
    ("title", StringType()),
    ("first_published", StringType()),
    ("company_name", StringType()),
    ("location", _struct(("name", StringType()))),
    ("departments", ArrayType(_struct(("name", StringType())))),
)

FEED_PAYLOADS = StructType(
    [
        StructField("payload_id", LongType(), True),
        StructField("board_id", LongType(), True),
        StructField("fetched_at", TimestampNTZType(), True),
        StructField("landed_at", TimestampNTZType(), True),
        StructField("http_status", IntegerType(), True),
        StructField("body", StringType(), True),
    ]
)

FACT = _struct(
    ("job_id", StringType()),
    ("internal_job_id", DoubleType()),
    ("title_id", LongType()),
    ("dept_id", LongType()),
    ("loc_id", LongType()),
    ("company_id", LongType()),
    ("open_date_id", IntegerType()),
    ("close_date_id", IntegerType()),
    ("job_status", StringType()),
    ("time_to_fill_days", DoubleType()),
    ("duration_days", DoubleType()),
)
FACT_COLUMNS = tuple(f.name for f in FACT.fields)

DIM_DATE = _struct(
    ("date_id", IntegerType()),
    ("date_full", DateType()),
    ("calendar_year", IntegerType()),
    ("calendar_quarter", IntegerType()),
    ("calendar_month", IntegerType()),
    ("month_name", StringType()),
    ("calendar_week", IntegerType()),
    ("calendar_day", IntegerType()),
    ("day_name", StringType()),
    ("day_of_year", IntegerType()),
    ("is_weekend", BooleanType()),
    ("is_weekday", BooleanType()),
    ("fiscal_year", IntegerType()),
    ("fiscal_quarter", IntegerType()),
)
DIM_DATE_COLUMNS = tuple(f.name for f in DIM_DATE.fields)


def conform(df, schema: StructType):
    """Select the schema's columns in order, cast to the declared types."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

"""Parsing landed listing-API payloads.

Bodies are parsed once into Spark's VARIANT type with ``try_parse_json``,
which returns NULL for text that is not complete JSON. Job fields are then
read with the declared ``FEED_JOB`` schema. Payloads can land more than once.
Repeated copies are removed at the job-element level on
``(payload_id, position)``, so large bodies are never shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from hirelake.schemas import FEED_JOB

# Quarantine reasons, in the order they are tested.
REASONS = ("http_error", "no_body", "bad_json", "no_jobs", "empty")


def _vget(v: Column, path: str, kind: str) -> Column:
    return F.try_variant_get(v, path, kind)


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body), ``jobs`` (its job array) and ``reason``.

    ``reason`` is NULL for a payload with at least one job element, otherwise
    the first failed test of: HTTP 200, non-empty body, complete JSON, an
    object whose ``jobs`` key holds an array, a non-empty array.
    """
    ok_status = F.coalesce(F.col("http_status") == 200, F.lit(False))
    has_body = F.col("body").isNotNull() & (F.length("body") > 0)
    # try_parse_json stops after one complete value, whatever follows. Put in an
    # array before a marker that no body can hold, a complete body leaves exactly
    # two elements and the marker is the second; anything else cuts it off.
    marker = uuid.uuid4().hex
    within = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(f',"{marker}"]')))
    values = _vget(within, "$", "array<variant>")
    complete = (F.size(values) == 2) & (_vget(within, "$[1]", "string") == marker)
    doc = F.when(ok_status & has_body & complete, _vget(within, "$[0]", "variant"))
    parsed = payloads.withColumn("doc", doc)
    jobs = _vget(F.col("doc"), "$.jobs", "array<variant>")
    parsed = parsed.withColumn("jobs", jobs)
    reason = (
        F.when(~ok_status, F.lit("http_error"))
        .when(~has_body, F.lit("no_body"))
        .when(F.col("doc").isNull(), F.lit("bad_json"))
        .when(F.col("jobs").isNull(), F.lit("no_jobs"))
        .when(F.size("jobs") == 0, F.lit("empty"))
    )
    return parsed.withColumn("reason", reason)


def is_valid(reason: Column | str = "reason") -> Column:
    """A payload is valid when its body is an object holding a job array,
    possibly empty."""
    r = F.col(reason) if isinstance(reason, str) else reason
    return r.isNull() | (r == "empty")


def body_length(body: Column | str = "body") -> Column:
    b = F.col(body) if isinstance(body, str) else body
    return F.length(b).cast("int")


def _declared_field(v: Column, name: str, kind) -> Column:
    if isinstance(kind, StructType):
        # A missing or null object stays NULL; its fields are matched by name.
        return _vget(v, f"$.{name}", kind.simpleString())
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, StructType):
        items = _vget(v, f"$.{name}", "array<variant>")
        return F.transform(
            items,
            lambda item: F.struct(
                *[_vget(item, f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in kind.elementType.fields]
            ),
        )
    return _vget(v, f"$.{name}", kind.simpleString())


def job_fields(element: Column) -> list[Column]:
    """Typed fields of one job element per the declared ``FEED_JOB`` schema,
    plus ``has_company_key`` (the key is present, even with a null value)."""
    cols = [_declared_field(element, f.name, f.dataType).alias(f.name) for f in FEED_JOB.fields]
    cols.append(_vget(element, "$.company_name", "variant").isNotNull().alias("has_company_key"))
    return cols


def typed_payloads(parsed: DataFrame, keep: tuple[str, ...] = ("board_id", "fetched_at")) -> DataFrame:
    """One row per landed payload row: ``payload_id``, ``keep`` columns,
    ``reason`` and ``elements``, the job elements as an array of typed structs
    (``position`` and the declared fields). Bodies and parsed documents are
    dropped, so this is a small frame to persist when several outputs derive
    from one parse."""
    elements = F.transform(
        F.col("jobs"), lambda e, i: F.struct(i.cast("int").alias("position"), *job_fields(e))
    )
    return parsed.select("payload_id", *keep, "reason", elements.alias("elements"))


def element_rows(typed: DataFrame, keep: tuple[str, ...] = ("board_id", "fetched_at")) -> DataFrame:
    """Job element rows of :func:`typed_payloads`, once per landing."""
    # The outer form keeps the optimizer from inferring a size(elements) > 0
    # filter and pushing it, with a second JSON parse, below the projection.
    return (
        typed.select("payload_id", *keep, F.explode_outer("elements").alias("__e"))
        .where(F.col("__e").isNotNull())
        .select("payload_id", *keep, "__e.*")
    )


def explode_elements(typed: DataFrame, keep: tuple[str, ...] = ("board_id", "fetched_at")) -> DataFrame:
    """Job element rows of :func:`typed_payloads`, repeated landings removed."""
    return element_rows(typed, keep).dropDuplicates(["payload_id", "position"])


def job_elements(parsed: DataFrame, keep: tuple[str, ...] = ("board_id", "fetched_at")) -> DataFrame:
    """One row per job element of every payload with a job array.

    Repeated landings of one payload are reduced to one set of elements;
    elements repeated inside a payload stay (their positions differ).
    Columns: ``payload_id``, ``keep`` columns, ``position`` (0-based), the
    declared job fields and ``has_company_key``. Fields are typed inside the
    array, so only small typed structs are exploded and shuffled.
    """
    return explode_elements(typed_payloads(parsed, keep), keep)


def job_ids() -> Column:
    """The ids of all job elements of a parsed payload, in order."""
    return F.transform(F.col("jobs"), lambda j: _vget(j, "$.id", "bigint"))


def payload_summary(parsed: DataFrame) -> DataFrame:
    """One row per distinct payload_id with its validity and element counts.

    Copies of a payload share their body, so any copy describes it;
    ``n_landings`` counts the copies and ``first_landed_at`` is the earliest.
    """
    per_row = parsed.select(
        "payload_id",
        "board_id",
        "fetched_at",
        "landed_at",
        "http_status",
        "reason",
        body_length().alias("body_length"),
        F.coalesce(F.size("jobs"), F.lit(0)).cast("long").alias("n_jobs"),
        F.coalesce(F.size(F.array_distinct(F.filter(job_ids(), lambda x: x.isNotNull()))), F.lit(0))
        .cast("long")
        .alias("n_distinct_ids"),
        _vget(F.col("doc"), "$.meta.total", "bigint").alias("declared_total"),
    )
    return per_row.groupBy("payload_id").agg(
        F.min("board_id").alias("board_id"),
        F.min("fetched_at").alias("fetched_at"),
        F.min("landed_at").alias("first_landed_at"),
        F.min("http_status").alias("http_status"),
        F.min("reason").alias("reason"),
        F.min("body_length").alias("body_length"),
        F.min("n_jobs").alias("n_jobs"),
        F.min("n_distinct_ids").alias("n_distinct_ids"),
        F.min("declared_total").alias("declared_total"),
        F.count(F.lit(1)).alias("n_landings"),
    )

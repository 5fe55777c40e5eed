"""The gold star schema: four name dimensions, the calendar and the job fact."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelake.config import RunParams
from hirelake.functions.dates import date_key, ntz, whole_days
from hirelake.functions.text import sql_initcap
from hirelake.operators.calendar import calendar_attributes, date_spine
from hirelake.operators.ids import sequential_ids_by
from hirelake.operators.joins import bounded_broadcast
from hirelake.operators.lineage import staged
from hirelake.schemas import DIM_DATE, FACT, conform

# Silver column behind each name dimension, with the dimension's id and name columns.
NAME_DIMENSIONS = {
    "company": ("company_name", "company_id", "company_name"),
    "department": ("department", "dept_id", "dept_name"),
    "location": ("location", "loc_id", "loc_name"),
    "title": ("title", "title_id", "title_name"),
}


@dataclass
class NameDimension:
    """A name dimension and the lookup from raw silver values to its ids.

    ``mapping`` has one row per distinct raw value (column ``raw``) with the id
    of its normalised name, so the costly normalisation runs once per distinct
    value instead of once per job.
    """

    table: DataFrame
    n_rows: int
    mapping: DataFrame
    n_mapping_rows: int
    id_col: str
    name_col: str


def name_dimensions(
    silver: DataFrame,
    specs: dict[str, tuple[str, str, str]] = NAME_DIMENSIONS,
    max_broadcast_rows: int = 1_000_000,
    known: DataFrame | None = None,
) -> dict[str, NameDimension]:
    """Build every name dimension in one pass over silver.

    Each dimension holds the distinct normalised names (spaces trimmed,
    INITCAP over letter and digit runs) of its silver column, numbered 1..n in
    binary name order; NULL names are left out. The distinct raw values of
    all columns are normalised once per value, numbered together and stored
    with their ids, so every lookup of the run reads that one small table.

    ``known`` (``field``, ``name``, ``id``) holds names that have an id already.
    They keep it and stay, even when unused; only new names are numbered, from
    the dimension's next free id on.
    """
    values = F.array(*[F.struct(F.lit(k).alias("field"), F.col(src).alias("raw")) for k, (src, _, _) in specs.items()])
    raw = silver.select(F.explode(values).alias("v")).select("v.*").where(F.col("raw").isNotNull()).distinct()
    # The distinct raw values per dimension are counted while they are stored.
    observation = Observation()
    counted = raw.observe(observation, *[F.count_if(F.col("field") == k).alias(k) for k in specs])
    normalized = staged(counted.withColumn("name", sql_initcap("raw")), "raw-names")
    raw_counts = {k: int(v or 0) for k, v in observation.get.items()}
    names = normalized.select("field", "name").distinct()
    if known is None:
        numbered, totals = sequential_ids_by(names, "field", "name", "id")
    else:
        numbered, totals = _extend_ids(names, known)
    lookup = normalized.join(bounded_broadcast(numbered, sum(totals.values()), max_broadcast_rows), ["field", "name"])
    lookup = staged(lookup.select("field", "raw", "id"), "name-lookup")
    dims = {}
    for key, (_, id_col, name_col) in specs.items():
        table = numbered.where(F.col("field") == key).select(F.col("id").alias(id_col), F.col("name").alias(name_col))
        mapping = lookup.where(F.col("field") == key).select("raw", F.col("id").alias(id_col))
        dims[key] = NameDimension(table, totals.get(key, 0), mapping, raw_counts.get(key, 0), id_col, name_col)
    return dims


def _extend_ids(names: DataFrame, known: DataFrame) -> tuple[DataFrame, dict]:
    """Add the names that ``known`` lacks, with each field's next free ids."""
    new, added = sequential_ids_by(names.join(known, ["field", "name"], "left_anti"), "field", "name", "id")
    used = {row["field"]: row for row in known.groupBy("field").agg(F.max("id").alias("last"), F.count(F.lit(1)).alias("n")).collect()}
    for field, row in used.items():
        new = new.withColumn("id", F.when(F.col("field") == field, F.col("id") + row["last"]).otherwise(F.col("id")))
    totals = {field: added.get(field, 0) + (used[field]["n"] if field in used else 0) for field in {*added, *used}}
    # Stored, as the tables behind ``known`` may be replaced by the result.
    return staged(known.select("field", "name", "id").unionByName(new), "name-ids"), totals


def calendar_bounds(silver: DataFrame, params: RunParams = RunParams()) -> DataFrame:
    """One row: the earliest open date and the latest close date, open jobs
    counting as closing today, both as dates."""
    return silver.agg(
        F.min("open_date").cast("date").alias("first_day"),
        F.max(F.coalesce(F.col("close_date"), ntz(params.today))).cast("date").alias("last_day"),
    )


def calendar_dimension(silver: DataFrame, params: RunParams = RunParams(), fiscal_start_month: int = 1) -> DataFrame:
    """One row per day of the calendar span, sorted by ``date_id``."""
    days = date_spine(calendar_bounds(silver, params))
    return conform(calendar_attributes(days, fiscal_start_month), DIM_DATE).orderBy("date_id")


def _lookup(df: DataFrame, column: str, lookup: DataFrame, key: str, n_rows: int, max_rows: int) -> DataFrame:
    side = bounded_broadcast(lookup.withColumnRenamed(key, column), n_rows, max_rows)
    return df.join(side, column, "left")


def build_fact(
    silver: DataFrame,
    dims: dict[str, NameDimension],
    params: RunParams = RunParams(),
    normalize_all_keys: bool = False,
) -> DataFrame:
    """One fact row per silver job.

    Title and company find their ids through their normalised names.
    Department and location match the dimension name exactly as stored, so a
    stored 'IT' misses 'It', unless ``normalize_all_keys`` is set. Ids of
    dimensions that are not in ``dims`` are left out. Date keys are yyyymmdd
    integers, kept even outside the calendar.
    """
    limit = params.max_broadcast_rows
    f = silver
    for key, d in dims.items():
        source = NAME_DIMENSIONS[key][0]
        if normalize_all_keys or key in ("title", "company"):
            f = _lookup(f, source, d.mapping, "raw", d.n_mapping_rows, limit)
        else:
            f = _lookup(f, source, d.table, d.name_col, d.n_rows, limit)
    missing = {id_col for key, (_, id_col, _) in NAME_DIMENSIONS.items() if key not in dims}
    closed = F.col("close_date").isNotNull()
    return conform(
        f.select(
            "job_id",
            "internal_job_id",
            *[dims[key].id_col for key in dims],
            date_key("open_date").alias("open_date_id"),
            date_key("close_date").alias("close_date_id"),
            F.when(closed, F.lit("Closed")).otherwise(F.lit("Open")).alias("job_status"),
            "time_to_fill_days",
            F.when(closed & F.col("open_date").isNotNull(), whole_days("open_date", "close_date")).alias(
                "duration_days"
            ),
        ),
        StructType([field for field in FACT if field.name not in missing]),
    )


@dataclass
class Star:
    """Silver (stored), its dimensions and the fact of one run."""

    silver: DataFrame
    dims: dict[str, NameDimension]
    dim_date: DataFrame
    fact: DataFrame
    params: RunParams

    def dim(self, key: str) -> DataFrame:
        return self.dims[key].table

    def with_names(self, fact: DataFrame | None = None, keys: tuple[str, ...] = ("department",)) -> DataFrame:
        """Fact rows with the names of the requested dimensions (NULL for a NULL key)."""
        out = self.fact if fact is None else fact
        for key in keys:
            d = self.dims[key]
            side = bounded_broadcast(d.table, d.n_rows, self.params.max_broadcast_rows)
            out = out.join(side, d.id_col, "left")
        return out


def build_star(
    silver: DataFrame,
    params: RunParams = RunParams(),
    normalize_all_keys: bool = False,
    keys: tuple[str, ...] = tuple(NAME_DIMENSIONS),
    stored: bool = False,
    known: DataFrame | None = None,
) -> Star:
    """Store silver once (unless it is ``stored``), then derive the calendar, the
    fact and the name dimensions in ``keys`` from it. The fact has the ids of
    these only. ``known`` names keep their ids, see :func:`name_dimensions`."""
    silver = silver if stored else staged(silver, "silver")
    specs = {key: NAME_DIMENSIONS[key] for key in keys}
    dims = name_dimensions(silver, specs, params.max_broadcast_rows, known) if keys else {}
    dim_date = calendar_dimension(silver, params)
    fact = build_fact(silver, dims, params, normalize_all_keys)
    return Star(silver, dims, dim_date, fact, params)


def load_star(spark, root: str | None = None, params: RunParams = RunParams()) -> Star:
    """The star as stored by the daily refresh, for reports that should not
    rebuild it: silver, the dimensions, the calendar and the fact read from
    their layers under ``root`` (default: the session's warehouse folder).

    Raw-value lookups are not stored, so a loaded star serves reports but
    cannot rebuild the fact.
    """
    from hirelake.config import warehouse_root
    from hirelake.sources.store import layer_path

    root = root or warehouse_root(spark)

    def read(layer: str, name: str) -> DataFrame:
        return spark.read.parquet(layer_path(root, layer, name))

    dims = {}
    for key, (_, id_col, name_col) in NAME_DIMENSIONS.items():
        table = read("gold", f"dim_{key}")
        dims[key] = NameDimension(table, table.count(), None, 0, id_col, name_col)
    return Star(read("silver", "jobs_silver"), dims, read("gold", "dim_date"), read("gold", "fact_jobs"), params)

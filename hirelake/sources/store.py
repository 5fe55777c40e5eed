"""The layered table store: bronze, silver and gold tables as Parquet folders
registered in the session catalog."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hirelake.config import warehouse_root


def layer_path(root: str, layer: str, name: str) -> str:
    """Folder of table ``layer.name``; the layer name is used as given."""
    return f"{root.rstrip('/')}/{layer.strip()}.db/{name}"


def register_table(spark: SparkSession, layer: str, name: str, path: str) -> None:
    """(Re)point catalog table ``layer.name`` at ``path``; the data is untouched."""
    layer = layer.strip()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    spark.sql(f"DROP TABLE IF EXISTS `{layer}`.`{name}`")
    spark.catalog.createTable(f"{layer}.{name}", path=path, source="parquet")


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the Parquet table at ``path`` by ``df``, which may read from it.

    The new version is written whole beside the old one, then both folders are
    renamed. If the write fails, the old table is untouched. The old version
    stays as ``<path>.replaced-<id>`` until the platform's retention removes it.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    new, old = f"{path}.new-{run}", f"{path}.replaced-{run}"
    df.write.partitionBy(*partition_by).parquet(new)
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = to_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(to_path(path)) and not files.rename(to_path(path), to_path(old)):
        raise OSError(f"could not move {path} to {old}; the new version is in {new}")
    if not files.rename(to_path(new), to_path(path)):
        files.rename(to_path(old), to_path(path))
        raise OSError(f"could not move {new} to {path}")


def materialize_table(
    df: DataFrame,
    layer: str,
    name: str,
    root: str | None = None,
    partition_by: Sequence[str] = (),
    register: bool = True,
) -> DataFrame:
    """Store ``df`` as table ``layer.name``, replacing any earlier version, and
    return the stored table read back. Without ``register``, the catalog does not
    learn of it."""
    spark = df.sparkSession
    root = root or warehouse_root(spark)
    path = layer_path(root, layer, name)
    replace_table(df, path, partition_by)
    if register:
        register_table(spark, layer, name, path)
    return spark.read.parquet(path)


def materialize_view(spark: SparkSession, query: str, layer: str, name: str) -> DataFrame:
    """Keep ``query``, SQL over stored tables, as the catalog's view
    ``layer.name``, replacing an earlier one. It holds no rows: every read runs
    the query on the tables as they are then."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS {query}")
    return spark.table(f"{layer}.{name}")


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to the Parquet table at ``path``, keeping duplicates."""
    df.write.mode("append").parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there."""
    from pyspark.errors import AnalysisException

    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the listing now
        return df
    except AnalysisException as missing:
        # A folder without files has no table yet either.
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None

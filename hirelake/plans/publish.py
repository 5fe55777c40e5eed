"""Publishing a warehouse build as one version, if its tests pass.

Every build goes to a folder of its own under ``<root>/versions``. Readers follow
the last entry of ``<root>/published``, an empty file whose name holds a running
number and the version. Creating it is one step on any file system, so all tables
switch together, and readers who opened a version keep it. Old versions stay until
the platform's retention removes them.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.config import RunParams
from hirelake.plans.audits import declared_results
from hirelake.plans.warehouse import DEFAULT, build_warehouse
from hirelake.sources.store import layer_path

LOG = logging.getLogger("hirelake.publish")


@dataclass(frozen=True)
class Version:
    """One complete build: all reads come from the same one."""

    spark: SparkSession
    root: str
    name: str

    @property
    def path(self) -> str:
        return f"{self.root.rstrip('/')}/versions/{self.name}"

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(layer_path(self.path, layer, name))


def new_version(spark: SparkSession, root: str) -> Version:
    """A version that nothing has been written to and no reader sees."""
    return Version(spark, root, uuid.uuid4().hex)


def build_version(spark: SparkSession, data_dir: str, root: str, params: RunParams = DEFAULT) -> Version:
    """Build the warehouse as a new version, unseen by readers."""
    version = new_version(spark, root)
    build_warehouse(spark, data_dir, params, version.path, register=False)
    return version


def _published(spark: SparkSession, root: str) -> tuple:
    """The file system, the folder of published versions and its entries in order."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/published")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
    return files, folder, sorted(name for name in names if "-" in name)


def published_version(spark: SparkSession, root: str) -> Version | None:
    """The version that readers should open, or None before the first one."""
    names = _published(spark, root)[2]
    return Version(spark, root, names[-1].split("-")[1]) if names else None


def publish(version: Version) -> tuple[bool, DataFrame]:
    """Run the declared tests on a build and make it the published version if none
    of its silver or gold tests fails.

    Bronze may hold a row without a job id, which silver drops, so its test only
    reports. A refused build leaves the published version as it was. Returns
    whether the build was published, and each test's result with ``blocking``.
    """
    spark = version.spark
    results = declared_results(spark, version.path).withColumn("blocking", ~F.col("table_name").startswith("bronze."))
    found = results.collect()
    for row in found:
        LOG.log(logging.INFO if row["passed"] else logging.WARNING, "%s.%s %s: %s failures", *row[:4])
    passed = all(row["passed"] for row in found if row["blocking"])
    if passed:
        files, folder, names = _published(spark, version.root)
        number = int(names[-1].split("-")[0]) + 1 if names else 1
        files.mkdirs(folder)
        entry = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, f"{number:012d}-{version.name}")
        if not files.createNewFile(entry):
            raise OSError(f"could not publish {version.path}")
    return passed, spark.createDataFrame(found, results.schema)

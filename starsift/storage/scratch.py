"""Intermediate tables in the cluster's shared directory.

Materializing a table truncates its lineage, protects it from executor loss, enables column
pruning downstream, and gives the optimizer accurate size statistics.
"""

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from starsift.errors import StarsiftError
from starsift.storage import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Scratch directories allocated by this process and not yet deleted.
_own_folders: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory that is
    deleted when the process exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise StarsiftError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="starsift-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory and register it for cleanup."""
    folder = filesystem.join(
        get_shared_folder(spark), "starsift", f"{label}-{uuid.uuid4().hex}"
    )
    _own_folders.add(folder)
    return folder


def _remove_owned_folder(spark: SparkSession, folder: str) -> None:
    if folder in _own_folders:
        fs, hadoop_path = filesystem.locate(spark, folder)
        fs.delete(hadoop_path, True)
        _own_folders.discard(folder)


def release_scratch(spark: SparkSession) -> None:
    """Delete all scratch directories created by this process, and nothing else.

    DataFrames are lazy and may read from these directories, so call this after writing results.
    """
    for folder in list(_own_folders):
        _remove_owned_folder(spark, folder)


class Scratch:
    """Manages intermediate tables and deletes them when they are no longer needed.

    Only directories created by this instance are ever deleted. When used as a context manager,
    it deletes all of them on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._written: list[str] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._remove_oldest(len(self._written))

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a scratch table and return a DataFrame that reads it."""
        folder = new_scratch_folder(self._spark, "table")
        df.write.parquet(folder)
        self._written.append(folder)
        return self._spark.read.schema(df.schema).parquet(filesystem.literal(folder))

    def supersede(self, df: DataFrame) -> DataFrame:
        """Materialize the next iteration's state, then delete all earlier states."""
        materialized = self.store(df)
        self._remove_oldest(len(self._written) - 1)
        return materialized

    def _remove_oldest(self, count: int) -> None:
        for _ in range(count):
            _remove_owned_folder(self._spark, self._written.pop(0))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table so that later or repeated reads do not recompute it."""
    return Scratch(df.sparkSession).store(df)

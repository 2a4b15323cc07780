"""Materialization of intermediate results so they are computed once and survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postroom.filesystem import NewDirectory

_application_folders: dict[str, str] = {}
_folder_lock = threading.Lock()
_table_folders: WeakKeyDictionary[DataFrame, NewDirectory] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session may do without the setting; it then uses the system's temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under this application's subdirectory of the shared folder.

    The subdirectory is created on first use and deleted when the application exits.
    """
    app_id = spark.sparkContext.applicationId
    with _folder_lock:
        if app_id not in _application_folders:
            folder = (
                f"{get_shared_folder(spark).rstrip('/')}/postroom-{uuid.uuid4().hex}"
            )
            NewDirectory(spark, folder).make_temporary()
            _application_folders[app_id] = folder
    return f"{_application_folders[app_id]}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch table and read them back.

    This truncates lineage like a checkpoint, and also lets downstream steps prune columns and
    choose join strategies based on the actual data size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    folder = NewDirectory(spark, path)
    rows.write.parquet(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _table_folders[materialized] = folder
    return materialized


def release(*tables: DataFrame) -> None:
    """Delete scratch tables created by `materialize`. They must not be read afterwards."""
    for table in tables:
        _table_folders.pop(table).remove()


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, list]:
    """Return the materialized rows and the metrics observed during the write (nulls become 0)."""
    observation = Observation()
    aliased_metrics = (
        metric.alias(f"measure{index}") for index, metric in enumerate(metrics)
    )
    materialized = materialize(rows.observe(observation, *aliased_metrics))
    return materialized, [value or 0 for value in observation.get.values()]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized rows and the row count."""
    materialized, (count,) = materialize_with_metrics(rows, F.count("*"))
    return materialized, count


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows for the duration of the context. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

"""Helpers for measuring a job's shuffle size when its joins exceed the broadcast threshold."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def broadcasting_up_to(spark: SparkSession, size: int) -> Iterator[None]:
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` in a local session and return the total size of the shuffle files it leaves."""
    disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    job()
    # Java's File.length() returns 0 if Spark has cleaned up the file since it was listed.
    return sum(
        spark._jvm.java.io.File(str(file)).length()
        for file in list_shuffle_files() - files_before
    )

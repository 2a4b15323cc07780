"""Utilities for processing Arrow batches inside Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from postroom.filesystem import HadoopPath
from postroom.scale.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "postroom-tasks.zip"
_shipped_app_ids: set[str] = set()
_shipping_lock = threading.Lock()


def ship_library() -> None:
    """Make this library importable on Python workers even if only the driver has it installed."""
    spark = SparkSession.active()
    app_id = spark.sparkContext.applicationId
    with _shipping_lock:
        # If the library runs from an archive, it was already distributed with the application.
        if app_id in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        scratch_dir = new_scratch_path(spark)
        HadoopPath(spark, scratch_dir).write_bytes(_ARCHIVE_NAME, buffer.getvalue())
        spark.sparkContext.addPyFile(
            HadoopPath(spark, f"{scratch_dir}/{_ARCHIVE_NAME}").absolute()
        )
        _shipped_app_ids.add(app_id)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices totalling at most `max_size`; an oversized row gets its own."""
    bounds, start = offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its group, given the sizes of consecutive groups."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def lengths(values: pa.Array) -> np.ndarray:
    """Return the length of each list (in elements) or string/binary (in bytes); 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)


def concat_list_groups(lists: pa.ListArray, sizes: np.ndarray) -> pa.ListArray:
    """Concatenate each consecutive group of lists into one list, given the group sizes."""
    return to_list_array(
        lists.flatten(), np.diff(offsets(lengths(lists))[offsets(sizes)])
    )


def to_binary_array(content: bytes, sizes: np.ndarray) -> pa.BinaryArray:
    """Split `content` into consecutive binary values of the given sizes."""
    bounds = offsets(sizes).tolist()
    return pa.array(
        [content[start:end] for start, end in zip(bounds, bounds[1:])], pa.binary()
    )

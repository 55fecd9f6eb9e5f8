"""Helpers for Python workers: shipping this library to the executors and building size-bounded batches."""

import io
import zipfile
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

import offerlens
from offerlens.sources import paths
from offerlens.workspace import new_scratch_location

BATCH_BYTES = 2 * 2**20

_shipped_app_ids: set[str] = set()


@cache
def _build_library_archive() -> bytes:
    package_dir = Path(offerlens.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors when it runs from a source checkout on the driver."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not Path(offerlens.__file__).is_file():
        return
    archive_path = f"{new_scratch_location(spark, 'library')}/offerlens-checkout.zip"
    paths.write_file(spark, archive_path, _build_library_archive())
    sc.addPyFile(archive_path)
    _shipped_app_ids.add(sc.applicationId)


def texts_to_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of ``texts`` and the n + 1 offsets that delimit the texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffer_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from the slices of ``data`` between consecutive ``offsets``, without copying the data."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    )


def balanced_ranges(offsets: np.ndarray, batch_bytes: int) -> Iterator[tuple[int, int]]:
    """Split items into index ranges of similar byte size, each exceeding ``batch_bytes`` by at most one item."""
    num_batches = max(1, -(-int(offsets[-1]) // batch_bytes))
    starts = np.searchsorted(
        offsets[:-1], np.arange(num_batches) * (offsets[-1] / num_batches)
    )
    bounds = np.unique([*starts, len(offsets) - 1]).tolist()
    return zip(bounds, bounds[1:])

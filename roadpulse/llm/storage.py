"""Python steps over Arrow batches, beside the intermediate tables of the shared folder."""

from __future__ import annotations

import ctypes
import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from roadpulse.sources.workspace import stored

#: Applications whose executors have got this package.
_SHIPPED: set[str] = set()


def map_arrow(df: DataFrame, function: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """`df.mapInArrow`, with this package sent along so that executors need not have it installed."""
    context, package = df.sparkSession.sparkContext, Path(__file__).parents[1]
    if context.applicationId not in _SHIPPED and package.is_dir():
        path = Path(tempfile.mkdtemp(prefix="roadpulse-package-"), "roadpulse.zip")
        with zipfile.ZipFile(path, "w") as archive:
            for source in sorted(package.rglob("*.py")):
                archive.write(source, source.relative_to(package.parent))
        context.addPyFile(str(path))
        _SHIPPED.add(context.applicationId)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        # Workers live on for later tasks; what this one has freed goes back to the machine.
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    return df.mapInArrow(run, schema)


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of rows that are equal in `keys`, from batches sorted by `keys`."""
    waiting: list[pa.RecordBatch] = []
    last: tuple | None = None
    for batch in batches:
        columns = [batch.column(batch.schema.get_field_index(k)).to_pylist() for k in keys]
        start = 0
        for row, key in enumerate(zip(*columns, strict=True)):
            if key != last:
                if row > start:
                    waiting.append(batch.slice(start, row - start))
                if waiting:
                    yield pa.Table.from_batches(waiting)
                waiting, start, last = [], row, key
        if batch.num_rows > start:
            waiting.append(batch.slice(start))
    if waiting:
        yield pa.Table.from_batches(waiting)


__all__ = ["map_arrow", "sorted_groups", "stored"]

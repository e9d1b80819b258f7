"""Apply Python functions to text on the executors in size-bounded Arrow batches."""

import io
import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from buyerflow.llm.arrays import run_starts
from buyerflow.sources.files import FileSystem
from buyerflow.sources.scratch import is_local, new_scratch_path

# Intermediate arrays are several times larger than the text, so batches are sliced to this size.
SLICE_BYTES = 1 << 20
# Each row counts as at least this many bytes, which also caps the number of rows per slice.
MIN_ROW_BYTES = 512

Batches = Iterator[pa.RecordBatch]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, unless it was submitted as an archive."""
    context = spark.sparkContext
    package_dir = Path(__file__).resolve().parent.parent
    if context in _contexts_with_library or not package_dir.is_dir():
        return
    if is_local(spark):
        python_paths = (str(package_dir.parent), context.environment.get("PYTHONPATH"))
        context.environment["PYTHONPATH"] = os.pathsep.join(filter(None, python_paths))
    else:
        context.addPyFile(_upload_archive(spark, package_dir))
    _contexts_with_library.add(context)


def _upload_archive(spark: SparkSession, package_dir: Path) -> str:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}.zip"
    filesystem = FileSystem(spark, path)
    filesystem.write_new(path, buffer.getvalue())
    return filesystem.qualified(path)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields dictionaries of the columns in `schema`."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(run, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[Batches], Iterator[dict]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `map_batches` to slices with about `slice_bytes` of `text`, which must be non-null."""

    def slice_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield from (
                batch[row_slice]
                for row_slice in _iter_slices(batch["text"], slice_bytes)
            )

    return map_batches(df, lambda batches: func(slice_batches(batches)), schema)


def make_batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to slices of a string or binary column."""
    ship_library(spark)

    def run(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(values[row_slice]) for row_slice in _iter_slices(values, SLICE_BYTES)]
        )

    return F.arrow_udf(run, return_type)


def _iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    sizes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), MIN_ROW_BYTES)
    starts = np.flatnonzero(run_starts(np.cumsum(sizes, dtype=np.int64) // slice_bytes))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )

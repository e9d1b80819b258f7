"""Discover input files that have not yet been ingested into a stored table.

Progress is tracked by file, not by timestamp, so out-of-order rows and tied timestamps are safe.
Files may be added to an input table at any time, but existing files must never be modified.
"""

import json
import re
from collections.abc import Iterator, Sequence
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from buyerflow.functions.frames import create_empty_df
from buyerflow.operators.purchases import filter_date_range
from buyerflow.sources.files import FileSystem
from buyerflow.sources.schemas import InputTable, normalize_types
from buyerflow.sources.versioned_table import VersionedTable


class LoadBatch(NamedTuple):
    """A named batch, with one DataFrame per source table in `rows`."""

    name: str
    rows: list[DataFrame]


def iter_pending_loads(
    table: VersionedTable,
    data_dir: str,
    *sources: InputTable,
    split_at: Sequence[date] = (),
) -> Iterator[LoadBatch]:
    """Yield batches not yet committed to `table`; commit each by name before requesting the next.

    All new files form one delivery, which is split into batches by `loaded_at` at the `split_at`
    dates. Its manifest is saved with the table before the first batch is yielded, so after a
    restart the remaining batches contain the same rows, even if more files have arrived.
    """
    spark = table.spark
    manifest_dir = f"{table.path}/deliveries"
    fs = FileSystem(spark, manifest_dir)
    manifest_names = fs.names_in(manifest_dir, ".json")
    manifests = [
        json.loads(fs.read_bytes(f"{manifest_dir}/{name}")) for name in manifest_names
    ]
    if manifests:
        yield from _iter_uncommitted_loads(
            table, len(manifests), manifests[-1], sources
        )

    recorded_sizes = {
        path: size for manifest in manifests for path, size in manifest["sizes"].items()
    }
    listings = {
        source.name: _list_file_sizes(spark, source.path_in(data_dir))
        for source in sources
    }
    current_sizes = {
        path: size for listing in listings.values() for path, size in listing.items()
    }
    for path in current_sizes.keys() & recorded_sizes.keys():
        if current_sizes[path] != recorded_sizes[path]:
            raise ValueError(
                f"{path} has changed since it was loaded; add new rows as new files"
            )
    if new_paths := current_sizes.keys() - recorded_sizes.keys():
        manifest = {
            "data_dir": data_dir,
            "files": {
                name: sorted(new_paths.intersection(listing))
                for name, listing in listings.items()
            },
            "sizes": {path: current_sizes[path] for path in new_paths},
            "split_at": sorted(map(str, split_at)),
        }
        # Fail on schema mismatches before writing the manifest, so bad files can still be replaced.
        batches = list(
            _iter_uncommitted_loads(table, len(manifests) + 1, manifest, sources)
        )
        fs.write_new(
            f"{manifest_dir}/{len(manifests) + 1:08}.json",
            json.dumps(manifest).encode(),
        )
        yield from batches


def _list_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the size of each file Spark would read from `path`, without opening any of them."""
    return dict(
        spark.read.format("binaryFile").load(path).select("path", "length").collect()
    )


def _iter_uncommitted_loads(
    table: VersionedTable,
    delivery_id: int,
    manifest: dict,
    sources: Sequence[InputTable],
) -> Iterator[LoadBatch]:
    date_ranges = enumerate(pairwise([None, *manifest["split_at"], None]), 1)
    batch_ranges = (
        (f"{sources[0].name}-{delivery_id}-{index}", bounds)
        for index, bounds in date_ranges
    )
    pending = [(name, bounds) for name, bounds in batch_ranges if not table.holds(name)]
    if pending:
        source_dfs = [_read(table.spark, source, manifest) for source in sources]
        for name, bounds in pending:
            yield LoadBatch(
                name, [filter_date_range(df, "loaded_at", *bounds) for df in source_dfs]
            )


def _read(spark: SparkSession, source: InputTable, manifest: dict) -> DataFrame:
    paths = manifest["files"][source.name]
    if not paths:
        return create_empty_df(spark, source.schema)
    reader = spark.read
    if not paths[0].endswith(source.path_in("")):
        # Set basePath so that Spark discovers partition columns from the file paths.
        reader = reader.option("basePath", source.path_in(manifest["data_dir"]))
    escaped_paths = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths)
    return normalize_types(reader.parquet(*escaped_paths), source)

"""Versioned Parquet tables with exactly-once batch commits."""

import json
import re
from collections import Counter
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from buyerflow.functions.frames import create_empty_df
from buyerflow.sources.files import FileSystem, UniqueFolder
from buyerflow.sources.scratch import Workspace

# Compact once a partition has this many fragments at the same compaction level, so each row is
# rewritten only a logarithmic number of times.
PIECES_PER_COMPACTION = 8

Reducer = Callable[[DataFrame], DataFrame]
MergeRule = Callable[[DataFrame, DataFrame], DataFrame]


class _PartitionFragment(NamedTuple):
    """A directory under `data` containing rows of one partition, with its compaction level."""

    folder: str
    partition: str
    compactions: int


class VersionedTable:
    """A table whose data directories are listed by the latest manifest in `<path>/versions`.

    Each batch is written once to a new directory under `<path>/data` and committed atomically by
    writing the next manifest. A failure before the commit leaves the table unchanged, and a batch
    whose ID is already committed is skipped. Concurrent writers are not supported.

    Values of `partition_col`, if set, must be non-null dates or numbers. `fold` reduces rows to one
    per key and must be associative and commutative; it is applied to appended rows on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_col: str | None = None,
        fold: Reducer = lambda df: df,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition = partition_col
        self._fold = fold
        self._files = FileSystem(spark, path)
        self._written: dict[str, UniqueFolder] = {}
        self._versions = self._files.names_in(f"{path}/versions", ".json")
        self._pieces: list[_PartitionFragment] = []
        if self._versions:
            manifest = json.loads(
                self._files.read_bytes(f"{path}/versions/{self._versions[-1]}")
            )
            self._pieces = [_PartitionFragment(**entry) for entry in manifest]

    def batches(self) -> list[str]:
        """Return the IDs of committed batches, oldest first."""
        batch_ids = (
            version.removesuffix(".json").partition("-")[2]
            for version in self._versions
        )
        return [batch_id for batch_id in batch_ids if batch_id]

    def holds(self, batch_id: str) -> bool:
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", batch_id):
            raise ValueError(
                f"batch name {batch_id!r} may hold only letters, digits, '-' and '_'"
            )
        return batch_id in self.batches()

    def has_files(self) -> bool:
        return bool(self._pieces)

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the table or the given partitions, reducing rows with `fold` when needed."""
        fragments = self._pieces if partitions is None else self._pieces_of(partitions)
        is_reduced = len({frag.partition for frag in fragments}) == len(fragments)
        return (
            self._read(fragments) if is_reduced else self._fold(self._read(fragments))
        )

    def partitions_of(self, df: DataFrame) -> set[object]:
        return {row[0] for row in df.select(self._partition).distinct().collect()}

    def append(self, batch_id: str, df: DataFrame, cluster: bool = True) -> None:
        """Append `df` as new files. Disable `cluster` if tasks already write few partitions."""
        if not self.holds(batch_id):
            self._commit(batch_id, self._fold(df), replaced=[], cluster=cluster)
            # Compact after the commit, since `df` may depend on fragments that compaction replaces.
            self._compact()

    def merge(
        self,
        batch_id: str,
        changes: DataFrame,
        merge_rule: MergeRule,
        cluster: bool = True,
    ) -> None:
        """Overwrite the partitions affected by `changes` with `merge_rule(existing, changes)`.

        Disable `cluster` if `merge_rule` already leaves each task with few partitions to write.
        """
        if self.holds(batch_id):
            return
        with Workspace(self.spark, "changes") as workspace:
            affected = self._pieces
            if affected and self._partition:
                changes = workspace.table(changes)
                affected = self._pieces_of(self.partitions_of(changes))
            self._commit(
                batch_id,
                merge_rule(self._read(affected), changes),
                affected,
                cluster=cluster,
            )

    def superseded(self) -> list[str]:
        """List directories not referenced by the latest manifest, safe to delete between runs.

        The table automatically deletes only those that it wrote during the current run.
        """
        referenced = {frag.folder for frag in self._pieces}
        write_dirs = self._files.names_in(f"{self.path}/data")
        fragment_dirs = (
            frag.folder for name in write_dirs for frag in self._pieces_in(name, 0)
        )
        return [
            f"{self.path}/data/{path}"
            for path in fragment_dirs
            if path not in referenced
        ]

    def _pieces_of(self, partitions: Iterable[object]) -> list[_PartitionFragment]:
        partition_names = {f"{self._partition}={value}" for value in partitions}
        return [frag for frag in self._pieces if frag.partition in partition_names]

    def _pieces_in(
        self, write_dir: str, compaction_level: int
    ) -> list[_PartitionFragment]:
        if not self._partition:
            return [_PartitionFragment(write_dir, "", compaction_level)]
        names = self._files.names_in(f"{self.path}/data/{write_dir}")
        return [
            _PartitionFragment(f"{write_dir}/{name}", name, compaction_level)
            for name in names
            if "=" in name
        ]

    def _read(self, fragments: list[_PartitionFragment]) -> DataFrame:
        if not fragments:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/data"
        )
        paths = (f"{self.path}/data/{frag.folder}" for frag in fragments)
        return reader.parquet(*paths).selectExpr(*self.schema.names)

    def _compact(self) -> None:
        tier_sizes = Counter(
            (frag.partition, frag.compactions) for frag in self._pieces
        )
        full_tiers = {
            tier for tier, count in tier_sizes.items() if count >= PIECES_PER_COMPACTION
        }
        eligible = [
            frag
            for frag in self._pieces
            if (frag.partition, frag.compactions) in full_tiers
        ]
        for level in sorted({frag.compactions for frag in eligible}):
            fragments = [frag for frag in eligible if frag.compactions == level]
            self._commit("", self._fold(self._read(fragments)), fragments, level + 1)

    def _commit(
        self,
        batch_id: str,
        df: DataFrame,
        replaced: list[_PartitionFragment],
        compaction_level: int = 0,
        cluster: bool = True,
    ) -> None:
        df = df.to(self.schema.toNullable())
        if cluster and self._partition:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", self._partition)
        write_dir = UniqueFolder(
            self.spark, f"{self.path}/data", f"write={len(self._versions)}"
        )
        df.write.parquet(write_dir.path, partitionBy=self._partition)
        added = self._pieces_in(write_dir.path.rpartition("/")[2], compaction_level)

        fragments = sorted({*self._pieces, *added}.difference(replaced))
        version = f"{len(self._versions):010}-{batch_id}.json"
        manifest = json.dumps([frag._asdict() for frag in fragments])
        self._files.write_new(f"{self.path}/versions/{version}", manifest.encode())
        self._pieces = fragments
        self._versions.append(version)

        self._written.update({frag.folder: write_dir for frag in added})
        for frag in replaced:
            if owned_dir := self._written.pop(frag.folder, None):
                owned_dir.remove(frag.partition)


def make_reducer(keys: list[str], **aggregations: str) -> Reducer:
    """Build a reducer that groups by `keys` and applies the given SQL aggregate to each column."""
    agg_exprs = [
        f"{function}({column}) AS {column}" for column, function in aggregations.items()
    ]
    return lambda df: df.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def make_aggregate_rule(keys: list[str], **aggregations: str) -> MergeRule:
    """Build a merge rule that aggregates existing rows and changes using `make_reducer`."""
    return lambda existing, changes: make_reducer(keys, **aggregations)(
        existing.unionByName(changes)
    )


def make_upsert_rule(*keys: str) -> MergeRule:
    """Build a merge rule that upserts changes into the existing rows by `keys`."""
    return lambda existing, changes: existing.join(
        changes, list(keys), "anti"
    ).unionByName(changes)

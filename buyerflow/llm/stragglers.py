"""Find near-duplicate links between non-hub members of MinHash buckets.

After the hub comparisons, a bucket may still contain stragglers: members outside its main
component. The symmetric difference of two sets equals that of their differences from the hub, so
the small differences already computed are enough to verify every remaining link exactly. Members
with too many unique differences are pruned first. The rest are compared in tiles of bounded size,
each of which emits only links to the smallest root of a component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerflow.llm.minhash import NearDuplicateRules
from buyerflow.operators.joins import lookup_join
from buyerflow.sources.scratch import Workspace

# Above this bucket size, pruning members before the pairwise comparison is worth the cost.
SMALL_BUCKET_MEMBERS = 64
# Approximate limits on members and differing shingles per block. A tile is a pair of blocks.
BLOCK_MEMBERS = 1024
BLOCK_SHINGLES = 1 << 19
_MATRIX_COLUMNS = 2048

_HUB_MEMBER_KEYS = ["hub", "doc_id"]


def find_straggler_links(
    members: DataFrame,
    comparisons: DataFrame,
    components: DataFrame,
    rules: NearDuplicateRules,
    workspace: Workspace,
) -> DataFrame:
    """Return links from `node` to a smaller `target` between roots not connected through a hub.

    `members` holds bucket membership, `comparisons` holds each member's `difference` from its hub,
    and `components` holds each document's current component `root`.
    """
    eligible_members = members.filter("n_members > 2")
    eligible_members = eligible_members.withColumn(
        "is_large", F.col("n_members") > SMALL_BUCKET_MEMBERS
    )
    isolated = _find_isolated_members(
        comparisons.join(
            eligible_members.filter("is_large"), _HUB_MEMBER_KEYS, "left_semi"
        ),
        rules,
    )
    weight = F.greatest(F.size("difference"), F.lit(BLOCK_SHINGLES // BLOCK_MEMBERS))
    candidates = workspace.table(
        eligible_members.join(
            isolated.withColumn("is_loner", F.lit(True)), _HUB_MEMBER_KEYS, "left"
        )
        .filter("is_loner IS NULL OR NOT is_large")
        .join(
            comparisons.select(*_HUB_MEMBER_KEYS, weight.alias("load")),
            _HUB_MEMBER_KEYS,
        )
        .join(components, "doc_id")
        .select("bucket", *_HUB_MEMBER_KEYS, "load", "root")
    )
    unresolved = lookup_join(
        candidates, workspace.table(_block_counts(candidates)), ["bucket"], "inner"
    )

    def link_roots(tile: pa.Table) -> pa.Table:
        return _link_tile_roots(tile, rules)

    tiles = _assign_tiles(unresolved.join(comparisons, _HUB_MEMBER_KEYS)).groupBy(
        "bucket", "lower", "upper"
    )
    return tiles.applyInArrow(link_roots, "node long, target long")


def _find_isolated_members(
    comparisons: DataFrame, rules: NearDuplicateRules
) -> DataFrame:
    """Return members that cannot match any other member of `comparisons` with the same hub.

    If only one member differs from the hub on a shingle, it also differs from every other member on
    it. This prunes buckets of documents that merely share a long passage in linear time.
    """
    return (
        comparisons.select(
            *_HUB_MEMBER_KEYS, "n_shingles", F.explode("difference").alias("shingle")
        )
        .groupBy("hub", "shingle")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(c).alias(c) for c in ("doc_id", "n_shingles")),
        )
        .filter("holders = 1")
        .groupBy(*_HUB_MEMBER_KEYS, "n_shingles")
        .count()
        .filter(f"{rules.min_percent} * count > {100 - rules.min_percent} * n_shingles")
        .select(*_HUB_MEMBER_KEYS)
    )


def _block_counts(candidates: DataFrame) -> DataFrame:
    """Return the main component's root and the block counts for each multi-component bucket."""
    return (
        candidates.groupBy("bucket", "root")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("load", "root")).alias("main"), F.sum("load").alias("total")
        )
        .filter("total > main.load")
        .selectExpr(
            "bucket",
            "main.root AS main_root",
            f"total <= {BLOCK_SHINGLES} AS fits",
            f"ceil((total - main.load) / {BLOCK_SHINGLES}) AS n_loose",
            f"ceil(main.load / {BLOCK_SHINGLES}) AS n_main",
        )
    )


def _assign_tiles(unresolved: DataFrame) -> DataFrame:
    """Replicate each member to its tiles, which are keyed by their `lower` and `upper` block.

    A bucket that `fits` in one block forms a single tile. In larger buckets, stragglers are hashed
    to the first blocks and the main component to the rest, and each straggler block is paired with
    every block. Blocks of the main component are never paired with each other.
    """
    block_expr = """CASE WHEN fits THEN 0
                    WHEN loose THEN pmod(xxhash64(doc_id), n_loose)
                    ELSE n_loose + pmod(xxhash64(doc_id), n_main) END"""
    paired_blocks_expr = (
        "sequence(0, if(loose AND NOT fits, n_loose + n_main, n_loose) - 1)"
    )
    return (
        unresolved.withColumn("loose", F.col("root") != F.col("main_root"))
        .selectExpr(
            "*", f"{block_expr} AS block", f"explode({paired_blocks_expr}) AS partner"
        )
        .selectExpr(
            "bucket",
            "least(block, partner) AS lower",
            "greatest(block, partner) AS upper",
            "root",
            "loose",
            "n_shingles",
            "difference",
        )
    )


def _link_tile_roots(tile: pa.Table, rules: NearDuplicateRules) -> pa.Table:
    """Link each root to the smallest root reachable from its members within the tile."""
    original_roots = tile["root"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    differences = tile["difference"].combine_chunks()
    hub_diff_sizes = differences.value_lengths().to_numpy().astype(np.int64)
    straggler_idx = np.flatnonzero(tile["loose"].to_numpy())
    roots = original_roots.copy()
    for member, n_common in zip(
        straggler_idx, _intersection_sizes(differences, straggler_idx)
    ):
        pair_diff_sizes = hub_diff_sizes[member] + hub_diff_sizes - 2 * n_common
        linked_roots = roots[rules.are_linked(sizes[member] + sizes, pair_diff_sizes)]
        if linked_roots.min() < linked_roots.max():
            roots[np.isin(roots, linked_roots)] = linked_roots.min()
    changed = roots < original_roots
    return pa.table({"node": original_roots[changed], "target": roots[changed]})


def _intersection_sizes(sets: pa.ListArray, query_idx: np.ndarray) -> np.ndarray:
    """Compute intersection sizes of the sets at `query_idx` with all sets, as a matrix product."""
    rows = sets.value_parent_indices().to_numpy()
    elements = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(elements) > 1
    shared_mask = is_shared[elements]
    rows = rows[shared_mask]
    columns = np.cumsum(is_shared)[elements[shared_mask]] - 1
    sizes = np.zeros((len(query_idx), len(sets)), np.int32)
    n_shared = np.count_nonzero(is_shared)
    for start in range(0, n_shared, _MATRIX_COLUMNS):
        width = min(_MATRIX_COLUMNS, n_shared - start)
        in_chunk = (columns >= start) & (columns < start + width)
        incidence = np.zeros((len(sets), width), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        sizes += (incidence[query_idx] @ incidence.T).astype(np.int32)
    sizes[np.arange(len(query_idx)), query_idx] = sets.value_lengths().to_numpy()[
        query_idx
    ]
    return sizes

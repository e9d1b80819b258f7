"""Exact top-k inner-product search over a forest of M-trees.

Vectors are hash-partitioned by id into trees of bounded size, which avoids skew even if one vector
appears in a third of the rows. The index is a table with one row per page. Queries are partitioned
into blocks, every block searches every tree, and the top matches from all trees are merged.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerflow.llm.mtree import NO_SCORE, MTree, Page
from buyerflow.llm.tasks import ship_library
from buyerflow.sources.scratch import materialize

TREE_SIZE = 16_384
PAGE_SIZE = 64
QUERY_BLOCK_SIZE = 16_384
# Number of queries per tree traversal.
_QUERY_BATCH_SIZE = 512
# Components are clamped to this magnitude so that sums of their squares stay finite.
_MAX_COMPONENT = 1e100

_PAGE_SCHEMA = """tree long, page long, scale double, is_leaf boolean, targets array<long>,
    vectors array<double>, radii array<double>, parent_distances array<double>"""


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and `vector`, quantizing each `embedding` component x to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Other
    columns are ignored.
    """

    def is_finite(x: Column) -> Column:
        return F.abs(x) < math.inf

    def quantize_component(x: Column) -> Column:
        limit = F.lit(_MAX_COMPONENT)
        scaled = F.greatest(F.least(x * scale, limit), -limit)
        return F.when(
            F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    components = F.col("embedding").cast("array<double>")
    valid_rows = embeddings.filter(
        F.col("vec_id").isNotNull() & F.forall(components, is_finite)
    )
    vector = F.transform(components, quantize_component).alias("vector")
    return valid_rows.select(F.col("vec_id").cast("long"), vector)


@dataclass(frozen=True)
class VectorIndex:
    """The `pages` of `n_trees` M-trees, which can be stored and searched any number of times."""

    pages: DataFrame
    n_trees: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool,
        block_size: int = QUERY_BLOCK_SIZE,
    ) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` matches.

        Queries must come from `quantize` and are deduplicated by id. Ties go to the smaller
        `vec_id`, and a query with fewer than `k` candidates returns them all. Shorter vectors are
        zero-padded, and scores saturate at 64 bits. Returns no rows without queries or vectors.
        """
        ship_library(queries.sparkSession)
        blocks, n_blocks = _partition_vectors(queries, block_size, "block")
        replicated_queries = blocks.withColumn(
            "tree", _explode_partition_ids(self.n_trees)
        )
        replicated_pages = self.pages.withColumn(
            "block", _explode_partition_ids(n_blocks)
        )

        def search_tree(tree: pa.Table, block: pa.Table) -> pa.Table:
            return _search_tree(tree, block, k, skip_own_id)

        matches = (
            replicated_pages.groupBy("tree", "block")
            .cogroup(replicated_queries.groupBy("tree", "block"))
            .applyInArrow(search_tree, "query_id long, vec_id long, score long")
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window)
        ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(F.col("rank") <= k)


def build_index(
    vectors: DataFrame, tree_size: int = TREE_SIZE, page_size: int = PAGE_SIZE
) -> VectorIndex:
    """Index the output of `quantize`. For duplicate ids, keep the vector with the smallest hash."""
    if page_size < 2:
        raise ValueError("a page must hold at least two entries")
    ship_library(vectors.sparkSession)

    def build_tree(rows: pa.Table) -> pa.Table:
        tree = MTree.build(*_to_padded_matrix(rows), page_size)
        tree_metadata = {"tree": rows["tree"][0].as_py(), "scale": tree.scale}
        return pa.Table.from_pylist(
            [
                {
                    **tree_metadata,
                    "page": page_id,
                    **vars(page),
                    "vectors": page.vectors.ravel(),
                }
                for page_id, page in enumerate(tree.pages)
            ]
        )

    trees, n_trees = _partition_vectors(vectors, tree_size, "tree")
    pages = trees.groupBy("tree").applyInArrow(build_tree, _PAGE_SCHEMA)
    return VectorIndex(materialize(pages, "vector-index"), n_trees)


def _partition_vectors(
    vectors: DataFrame, partition_size: int, partition_col: str
) -> tuple[DataFrame, int]:
    """Deduplicate by id and add a hash-based `partition_col`; also return the partition count."""
    n_rows, n_ids = vectors.agg(F.count("*"), F.count_distinct("vec_id")).first()
    if n_rows > n_ids:
        lowest_hash_vector = F.min_by("vector", F.xxhash64("vector")).alias("vector")
        vectors = vectors.groupBy("vec_id").agg(lowest_hash_vector)
    n_partitions = max(math.ceil(n_ids / partition_size), 1)
    partition_id = F.pmod(F.xxhash64("vec_id"), n_partitions).alias(partition_col)
    return vectors.select("vec_id", "vector", partition_id), n_partitions


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_partitions - 1)))


def _to_padded_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids and a matrix of their vectors, zero-padded to the longest."""
    rows = rows.sort_by("vec_id")
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(rows), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows["vec_id"].to_numpy(), matrix


def _deserialize_tree(rows: pa.Table) -> MTree:
    rows = rows.sort_by("page")
    pages = []
    for page_id in range(len(rows)):
        targets, vectors, radii, parent_distances = (
            rows[name][page_id].values.to_numpy()
            for name in ("targets", "vectors", "radii", "parent_distances")
        )
        vectors = vectors.reshape(len(targets), len(vectors) // len(targets))
        is_leaf = rows["is_leaf"][page_id].as_py()
        pages.append(Page(is_leaf, targets, vectors, radii, parent_distances))
    return MTree(pages, rows["scale"][0].as_py())


def _search_tree(
    pages: pa.Table, block: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    schema = pa.schema([(name, pa.int64()) for name in ("query_id", "vec_id", "score")])
    if not len(pages) or not len(block):
        return schema.empty_table()
    tree = _deserialize_tree(pages)
    query_ids, queries = _to_padded_matrix(block)
    n_dims = tree.pages[0].vectors.shape[1]
    queries = np.pad(
        queries[:, :n_dims], ((0, 0), (0, max(n_dims - queries.shape[1], 0)))
    )
    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        top_k = tree.search(
            queries[batch], k, query_ids[batch] if skip_own_id else None
        )
        valid_idx = np.nonzero(top_k.scores != NO_SCORE)
        columns = [
            query_ids[batch][valid_idx[0]],
            top_k.ids[valid_idx],
            top_k.scores[valid_idx],
        ]
        results.append(pa.table(columns, schema=schema))
    return pa.concat_tables(results)

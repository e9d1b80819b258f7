"""Near-duplicate document detection using MinHash LSH with star-shaped candidate graphs.

1. Compute a signature for each text. Texts with identical shingle sets are represented by the one
   with the smallest id, so any number of exact duplicates costs a single aggregation.
2. Hash each signature band to a bucket. The smallest id in a bucket is its hub, and other members
   are compared only with the hub: n - 1 candidate pairs for n members, verified on the full sets.
3. Compute connected components over the verified links.
4. A member that did not match its hub may still match another member. `stragglers` finds all such
   links exactly, and they are used to merge components further.

Bucket sizes are not capped. A link is missed only if no band matches; see `NearDuplicateRules`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerflow.functions.columns import quoted
from buyerflow.llm import minhash
from buyerflow.llm.arrays import from_byte_buffers
from buyerflow.llm.columns import doc_id, input_partition_id, sanitized_text
from buyerflow.llm.minhash import NearDuplicateRules
from buyerflow.llm.stragglers import find_straggler_links
from buyerflow.llm.tasks import Batches, map_texts
from buyerflow.operators.components import connected_components
from buyerflow.operators.joins import broadcast_if_small, lookup_join
from buyerflow.sources.scratch import Workspace, materialize

# Large stars are split into partitions (arms) of about this size, each with a copy of the hub.
ARM_MEMBERS = 64


def near_duplicate_groups(
    docs: DataFrame, rules: NearDuplicateRules = NearDuplicateRules()
) -> DataFrame:
    """Return `n_shingles`, `component_id` (the smallest connected id) and `kept` per `doc_id`.

    A document is kept if it has the smallest id in its component. Null texts and texts without
    words have no shingles and are never linked. Rows that share an id count as one document; if
    their texts differ, the text with the largest hash is used. Rows with a null id cannot be linked
    and are omitted. Other columns are ignored, and empty input returns no rows.
    """
    return _compute_components(docs, rules).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, rules: NearDuplicateRules = NearDuplicateRules()
) -> DataFrame:
    """Keep one unchanged row per `near_duplicate_groups` component, plus all rows with a null id."""
    duplicates = _compute_components(docs, rules).filter("NOT kept OR n_rows > 1")
    duplicates = materialize(
        duplicates.select("doc_id", "n_rows", "kept"), "duplicates"
    )
    dropped_ids = broadcast_if_small(duplicates.filter("NOT kept").select("doc_id"))
    unique_docs = _deduplicate_by_id(docs, duplicates, F.xxhash64(sanitized_text()))
    return unique_docs.join(dropped_ids, "doc_id", "left_anti").select(
        *map(quoted, docs.columns)
    )


def _deduplicate_by_id(
    df: DataFrame, id_counts: DataFrame, text_hash: Column
) -> DataFrame:
    """For each id with `n_rows` > 1 in `id_counts`, keep the row with the largest `text_hash`."""
    duplicate_ids = id_counts.filter("n_rows > 1").select("doc_id", "n_rows")
    if duplicate_ids.isEmpty():
        return df
    keyed = df.select(
        doc_id(), text_hash.alias("text_hash"), F.struct("*").alias("row")
    )
    unique_rows, duplicate_rows = (
        lookup_join(
            keyed,
            duplicate_ids,
            ["doc_id"],
            how,
            row_counts="n_rows",
            salt=input_partition_id(),
        )
        for how in ("left_anti", "left_semi")
    )
    deduplicated = duplicate_rows.groupBy("doc_id").agg(
        F.max_by("row", "text_hash").alias("row")
    )
    return unique_rows.select("row").union(deduplicated.select("row")).select("row.*")


def _compute_components(docs: DataFrame, rules: NearDuplicateRules) -> DataFrame:
    texts = docs.select(doc_id(), sanitized_text()).filter("doc_id IS NOT NULL")
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        signatures = workspace.table(_compute_text_signatures(texts, rules))
        documents = workspace.table(_select_one_text_per_id(signatures))
        signatures = _deduplicate_by_id(signatures, documents, F.col("text_hash"))
        texts = _deduplicate_by_id(texts, documents, F.col("text_hash"))
        first_doc = F.min(F.struct("doc_id", "text_hash")).alias("first")
        canonical_docs = (
            documents.filter("n_shingles > 0").groupBy("fingerprint").agg(first_doc)
        )
        canonical_docs = workspace.table(
            canonical_docs.select("fingerprint", "first.*")
        )

        canonical_signatures = signatures.join(
            canonical_docs, ["doc_id", "text_hash"], "left_semi"
        )
        members = workspace.table(_bucket_members(canonical_signatures, workspace))
        star_partitions = workspace.table(
            _assign_star_partitions(members).join(
                canonical_docs.drop("fingerprint"), "doc_id"
            )
        )
        comparisons = workspace.table(_compare_with_hubs(texts, star_partitions, rules))

        hub_links = comparisons.filter("linked").selectExpr(
            "doc_id AS node", "hub AS target"
        )
        components = workspace.table(
            _propagate_roots(
                canonical_docs.withColumn("root", F.col("doc_id")), hub_links
            )
        )
        components = _propagate_roots(
            components,
            find_straggler_links(members, comparisons, components, rules, workspace),
        )

        roots = workspace.table(components.select("fingerprint", "root"))
        groups = (
            lookup_join(documents, roots, ["fingerprint"])
            .selectExpr(
                "doc_id",
                "n_rows",
                "n_shingles",
                "coalesce(root, doc_id) AS component_id",
            )
            .withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )
        return materialize(groups, "duplicate-groups")


def _propagate_roots(components: DataFrame, links: DataFrame) -> DataFrame:
    """Replace each `root` with the smallest root reachable through `links`."""
    root_mapping = connected_components(links.distinct()).toDF("root", "smallest")
    joined = lookup_join(components, root_mapping, ["root"])
    return joined.withColumn("root", F.coalesce("smallest", "root")).drop("smallest")


def _compute_text_signatures(texts: DataFrame, rules: NearDuplicateRules) -> DataFrame:
    def compute_signatures(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            shingle_sets = minhash.build_shingle_sets(
                batch["text"], rules.shingle_words
            )
            buckets = minhash.compute_lsh_buckets(
                shingle_sets, rules.bands, rules.band_bins
            )
            offsets = np.arange(len(batch) + 1, dtype=np.int32)
            yield {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": shingle_sets.sizes,
                "fingerprint": from_byte_buffers(
                    shingle_sets.fingerprints().ravel(), 16 * offsets
                ),
                "buckets": pa.ListArray.from_arrays(
                    rules.bands * offsets, buckets.ravel()
                ),
            }

    schema = "doc_id long, text_hash long, n_shingles long, fingerprint binary, buckets array<long>"
    return map_texts(texts, compute_signatures, schema)


def _select_one_text_per_id(signatures: DataFrame) -> DataFrame:
    max_hash_text = F.max(F.struct("text_hash", "n_shingles", "fingerprint")).alias(
        "text"
    )
    documents = signatures.groupBy("doc_id").agg(
        F.count("*").alias("n_rows"), max_hash_text
    )
    return documents.select("doc_id", "n_rows", "text.*")


def _bucket_members(signatures: DataFrame, workspace: Workspace) -> DataFrame:
    """Return `bucket`, `hub`, `n_members` and `doc_id` for every non-hub bucket member.

    Near-duplicates collide in many bands, so buckets with identical members are deduplicated.
    """
    entries = signatures.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(
            F.min("doc_id").alias("hub"),
            F.count("*").alias("n_members"),
            F.sum(F.xxhash64("doc_id").cast("decimal(19)")).alias("roster"),
        )
        .filter("n_members > 1")
        .groupBy("hub", "n_members", "roster")
        .agg(F.min("bucket").alias("bucket"))
        .drop("roster")
    )
    return lookup_join(
        entries, workspace.table(shared_buckets), ["bucket"], "inner"
    ).filter("doc_id > hub")


def _assign_star_partitions(members: DataFrame) -> DataFrame:
    """Assign each (`hub`, `doc_id`) pair a partition, `arm`, replicating the hub to all its arms."""
    n_partitions = F.ceil(F.max("n_members") / ARM_MEMBERS)
    member_rows = members.groupBy("hub", "doc_id").agg(
        F.pmod(F.xxhash64("doc_id"), n_partitions).alias("arm")
    )
    hub_rows = (
        member_rows.select("hub", "arm").distinct().withColumn("doc_id", F.col("hub"))
    )
    return member_rows.unionByName(hub_rows)


def _compare_with_hubs(
    texts: DataFrame, star_partitions: DataFrame, rules: NearDuplicateRules
) -> DataFrame:
    """Return `linked` and the symmetric `difference` of shingles for each (`hub`, `doc_id`) pair."""

    def compare_shingles(batches: Batches) -> Iterator[dict]:
        hub_set = None
        for batch in batches:
            shingle_sets = minhash.build_shingle_sets(
                batch["text"], rules.shingle_words
            )
            hub_ids = batch["hub"].to_numpy()
            doc_ids = batch["doc_id"].to_numpy()
            is_candidate = doc_ids != hub_ids
            linked, differences = [], []
            for row in range(len(batch)):
                if not is_candidate[row]:
                    hub_set = shingle_sets[row]
                    continue
                difference = np.setxor1d(hub_set, shingle_sets[row], assume_unique=True)
                linked.append(
                    rules.are_linked(
                        len(hub_set) + len(shingle_sets[row]), len(difference)
                    )
                )
                differences.append(difference.view(np.int64))
            yield {
                "hub": hub_ids[is_candidate],
                "doc_id": doc_ids[is_candidate],
                "n_shingles": shingle_sets.sizes[is_candidate],
                "linked": linked,
                "difference": differences,
            }

    # The hub has the smallest id, so it sorts before the other members of its arm.
    partitioned_texts = (
        texts.join(broadcast_if_small(star_partitions), ["doc_id", "text_hash"])
        .repartition("hub", "arm")
        .sortWithinPartitions("hub", "doc_id")
        .select("hub", "doc_id", "text")
    )
    schema = (
        "hub long, doc_id long, n_shingles long, linked boolean, difference array<long>"
    )
    return map_texts(partitioned_texts, compare_shingles, schema)

"""Add platform and category labels to sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerflow.functions.columns import fill_null, string_array
from buyerflow.operators.grids import build_single_row_grid
from buyerflow.operators.joins import lookup_join
from buyerflow.settings import OTHER, LabelMap
from buyerflow.sources.scratch import materialize

# The catalogue or a label map is broadcast up to this on-disk size; above it, the join is salted.
CATALOGUE_BROADCAST_BYTES = 16 * 1024 * 1024
# Up to this many entries, a per-row lookup in a map literal is faster than a join.
INLINE_MAP_ENTRIES = 32


def add_label(
    df: DataFrame,
    label_col: str,
    raw_col: str,
    mapping: LabelMap,
    fallback: str | None = OTHER,
) -> DataFrame:
    """Map `raw_col` to its label in `label_col`, using `fallback` for null and unmapped values."""
    raw_names = string_array(list(mapping.entries))
    labels = string_array(list(mapping.entries.values()))
    if len(mapping.entries) <= INLINE_MAP_ENTRIES:
        label = F.try_element_at(F.map_from_arrays(raw_names, labels), raw_col)
        return df.withColumn(label_col, fill_null(label, fallback))
    lookup = build_single_row_grid(df.sparkSession).select(
        F.inline(F.arrays_zip(raw_names, labels))
    )
    lookup = materialize(lookup.toDF(raw_col, "_label"), "label-map")
    labelled = lookup_join(
        df, lookup, [raw_col], broadcast_limit=CATALOGUE_BROADCAST_BYTES
    )
    return labelled.select(
        *df.drop(label_col).columns, fill_null("_label", fallback).alias(label_col)
    )


def add_platform_label(
    df: DataFrame, mapping: LabelMap, fallback: str | None = OTHER
) -> DataFrame:
    """Add `platform`, the label of `marketplace_name`."""
    return add_label(df, "platform", "marketplace_name", mapping, fallback)


def add_category_label(
    df: DataFrame, mapping: LabelMap, fallback: str | None = OTHER
) -> DataFrame:
    """Add `category`, the label of `category_raw`."""
    return add_label(df, "category", "category_raw", mapping, fallback)


def join_catalogue(df: DataFrame, variants: DataFrame) -> DataFrame:
    """Left-join variant attributes derived from the catalogue."""
    return lookup_join(
        df, variants, ["variant_id"], broadcast_limit=CATALOGUE_BROADCAST_BYTES
    )


def join_product_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add `category_raw` and `listings`, both null for variants missing from the catalogue.

    Variants with multiple listings are deduplicated to their minimum non-null category, so the
    join never fans out.
    """
    variants = products.groupBy("variant_id").agg(
        F.expr("min(transformed_category) AS category_raw"),
        F.expr("count(*) AS listings"),
    )
    return join_catalogue(df, variants)


def filter_tracked_labels(
    df: DataFrame, dimension: str, labels: list[str]
) -> DataFrame:
    """Keep rows whose `dimension` is in `labels`, and add its 1-based position as `label_order`."""
    position = F.array_position(string_array(labels), F.col(dimension)).cast("int")
    return df.withColumn("label_order", position).filter("label_order > 0")

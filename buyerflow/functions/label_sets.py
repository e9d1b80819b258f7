"""Sets of platform or category labels: bitmasks for low cardinality, arrays for high."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from buyerflow.functions.columns import string_array

# Bits 1 to 63 of each mask represent labels; any other value maps to bit 0.
_LABELS_PER_MASK = 63
# Above this limit, an array of a buyer's few labels is smaller than the masks for all labels.
MAX_MASKED_LABELS = 4 * _LABELS_PER_MASK


@dataclass(frozen=True)
class LabelSet:
    """A bitmask-encoded set of the `labels` that occur in a group's `dimension` column.

    Unlike `collect_set`, masks have a fixed width, so millions of small groups stay in Spark's hash
    aggregation instead of falling back to a sort, and each mask costs eight bytes to shuffle.
    """

    dimension: str
    labels: list[str]

    @property
    def _masks(self) -> dict[str, list[str]]:
        starts = range(0, max(len(self.labels), 1), _LABELS_PER_MASK)
        return {
            f"{self.dimension}_mask_{i}": self.labels[i : i + _LABELS_PER_MASK]
            for i in starts
        }

    @property
    def columns(self) -> list[str]:
        """Names of the mask columns produced by `gather` and read by the other methods."""
        return list(self._masks)

    def gather(self) -> list[Column]:
        """Return the aggregate expressions that reduce a group's labels to bitmasks."""

        def label_to_bit(labels: list[str]) -> Column:
            position = F.array_position(string_array(labels), F.col(self.dimension))
            return F.call_function("shiftleft", F.expr("1L"), position.cast("int"))

        return [
            F.bit_or(label_to_bit(labels)).alias(mask)
            for mask, labels in self._masks.items()
        ]

    def members(self) -> Column:
        """Decode a row's bitmasks into an array, preserving the order of `labels`."""

        def decode_mask(mask: str, labels: list[str]) -> Column:
            return F.filter(
                string_array(labels), lambda _, index: F.bit_get(mask, index + 1) == 1
            )

        return F.concat(
            *(decode_mask(mask, labels) for mask, labels in self._masks.items())
        )


@dataclass(frozen=True)
class LabelArray:
    """A sorted-array alternative to `LabelSet` whose cost is independent of label cardinality."""

    dimension: str

    @property
    def columns(self) -> list[str]:
        return [f"{self.dimension}_labels"]

    def gather(self) -> list[Column]:
        return [F.sort_array(F.collect_set(self.dimension)).alias(*self.columns)]

    def members(self) -> Column:
        return F.col(*self.columns)


def create_label_set(dimension: str, labels: list[str]) -> LabelSet | LabelArray:
    """Choose the cheaper set encoding for a column containing only `labels`. Members are sorted."""
    if len(labels) > MAX_MASKED_LABELS:
        return LabelArray(dimension)
    return LabelSet(dimension, sorted(labels))

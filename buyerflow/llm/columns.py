"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def row_key(*content_cols: str | Column) -> Column:
    """Build a non-null join key that distinguishes rows sharing a `doc_id` by content hash."""
    return F.struct(F.col("doc_id"), F.xxhash64(*content_cols).alias("content")).alias(
        "row_key"
    )


def input_partition_id() -> Column:
    """Return the row's input partition ID, which is stable across task retries.

    Used as a salt or final sort key, it keeps even identical rows as distributed as in the input.
    """
    return F.spark_partition_id()


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `n_folds`. A null ID belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark may otherwise inline a column into the lambda of an array function and re-evaluate it for
    each element.
    """
    return F.transform(F.array(value), body)[0]

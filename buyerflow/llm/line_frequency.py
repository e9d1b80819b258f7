"""Quality rules: remove per-host boilerplate lines and reject documents that lose too much text.

Menus, footers and notices recur across a host's documents. Lines are hashed after lowercasing,
removing whitespace and replacing each number with 0. Document frequency is computed per host and
hash, and lines above the host's threshold are removed. That aggregation shuffles only hashes.
The module uses only built-in Spark functions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerflow.llm.columns import WORD_PATTERN, let, row_key, sanitized_text, words
from buyerflow.operators.joins import broadcast_if_small, lookup_join
from buyerflow.sources.scratch import Workspace, materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate removal and document filtering.

    A line is removed if it appears in more than `max_line_share` of its host's documents. That
    threshold is clamped between `always_allowed_docs` (to protect small hosts) and `max_line_docs`.
    A document is rejected if line removal drops more than `max_removed_percent` of its words or
    leaves fewer than `min_words_left`. It fails the base checks if its original text has fewer than
    `min_words` words, or more than `max_repeat_percent` of its words in repeated word trigrams.
    """

    max_line_share: float = 0.01
    always_allowed_docs: int = 4
    max_line_docs: int = 200
    max_removed_percent: int = 50
    min_words_left: int = 30
    min_words: int = 50
    max_repeat_percent: int = 50


def evaluate_document_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return `doc_id`, the `MEASURES`, quality flags, removal counts and `clean_text` per row.

    Metrics describe the original text: `word_chars` counts code points in words, `n_symbols` counts
    `SYMBOL_PATTERN` matches, `n_dup_lines` counts non-blank lines that duplicate an earlier line,
    and `n_repeat_words` counts words in repeated word trigrams. `base_failed` marks documents that
    fail the base checks, and `kept` marks those that pass both the base and line-removal checks.

    Null or empty text has no words and fails. A null host is treated as its own host. Each input
    row produces one output row. Duplicate rows count as one document, and rows with null ids are
    distinguished by text. Blank lines are never removed. Other columns are ignored, and empty input
    returns no rows.
    """
    return _apply_quality_rules(docs, rules, host_col).select(
        "row_key.doc_id",
        *MEASURES,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
        "clean_text",
    )


def clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return rows kept by `evaluate_document_quality`, with clean text and other columns intact."""
    # A filter would be pushed down below the metric columns, recomputing them on every reference.
    text_if_kept = F.explode(F.when(F.col("kept"), F.array("clean_text"))).alias("text")
    cleaned = _apply_quality_rules(docs, rules, host_col).select("row", text_if_kept)
    return cleaned.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, host_col: str
) -> DataFrame:
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        row_key(host_col, "text"),
        F.xxhash64(host_col).alias("host"),
        sanitized_text(),
    )
    removals = broadcast_if_small(_find_frequent_lines(keyed_docs, rules))
    docs_with_metrics = _with_measures(keyed_docs).join(removals, "row_key", "left")

    n_words = F.col("n_words")
    n_removed = F.col("n_removed_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    excessive_removal = (100 * n_removed > rules.max_removed_percent * n_words) | (
        (n_removed > 0) & (n_words - n_removed < rules.min_words_left)
    )
    quality_flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & ~excessive_removal,
    }
    return _remove_flagged_lines(docs_with_metrics).withColumns(quality_flags)


def _find_frequent_lines(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return `row_key` and `removed` (line indices and word counts) for each affected document."""
    normalized = F.regexp_replace(F.lower(F.array_join("words", "")), "[0-9]+", "0")
    lines = (
        docs.select(
            "row_key", "host", F.posexplode(F.split("text", "\n")).alias("at", "line")
        )
        .filter(F.col("line").rlike(WORD_PATTERN))
        .withColumn("words", words(F.col("line")))
        .withColumns({"line": F.xxhash64(normalized), "words": F.size("words")})
    )
    with Workspace(docs.sparkSession, "lines") as workspace:
        lines = workspace.table(lines)
        n_docs = F.count_distinct("row_key")
        limit = F.least(n_docs * rules.max_line_share, F.lit(rules.max_line_docs))
        limits = workspace.table(lines.groupBy("host").agg(limit.alias("limit")))
        doc_counts = lines.groupBy("host", "line").agg(n_docs.alias("n_docs"))
        candidates = workspace.table(
            doc_counts.filter(F.col("n_docs") > rules.always_allowed_docs)
        )
        frequent = lookup_join(candidates, limits, ["host"]).filter(
            F.col("n_docs") > F.col("limit")
        )
        frequent = workspace.table(frequent.select("host", "line"))
        flagged_lines = lookup_join(lines, frequent, ["host", "line"], "left_semi")
        removed = F.collect_set(F.struct("at", "words")).alias("removed")
        return materialize(
            flagged_lines.groupBy("row_key").agg(removed), "removed-lines"
        )


def _with_measures(docs: DataFrame) -> DataFrame:
    text, all_words = F.col("text"), F.col("words")
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    metrics = {
        "n_words": F.size(all_words),
        "word_chars": F.length(F.array_join(all_words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            nonblank_lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_trigram_words(all_words),
    }
    metrics = {name: metric.cast("long") for name, metric in metrics.items()}
    return docs.withColumn("words", words(text)).withColumns(metrics).drop("words")


def _count_repeated_trigram_words(all_words: Column) -> Column:
    """Count the words covered by repeated word trigrams, sorting to find the duplicates.

    Integers sort much faster than strings, so each trigram's hash and position are packed into one
    long. Only trigrams with duplicate hashes are then compared as text.
    """
    n_trigrams = F.size(all_words) - 2

    def get_trigram(pos: Column) -> list[Column]:
        return [all_words[pos], all_words[pos + 1], all_words[pos + 2]]

    def pack_key(pos: Column) -> Column:
        return F.shiftleft(F.hash(*get_trigram(pos)).cast("long"), 32).bitwiseOR(pos)

    def decode_key(key: Column) -> Column:
        pos = key.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(pos)).alias("window"), pos.alias("at")
        )

    keys = F.transform(F.sequence(F.lit(0), n_trigrams - 1), pack_key)
    candidates = _filter_duplicate_entries(keys, lambda key: F.shiftright(key, 32))
    starts = _filter_duplicate_entries(
        F.transform(candidates, decode_key), lambda entry: entry["window"]
    )["at"]
    word_positions = F.flatten(
        F.transform(starts, lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    return F.when(n_trigrams > 1, F.size(F.array_distinct(word_positions))).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, key_func: Callable[[Column], Column]
) -> Column:
    """Return all entries with a duplicate key. `key_func` must extract the leading sort key."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, pos: Column) -> Column:
            prev_key, next_key = (
                key_func(F.get(sorted_entries, pos + step)) for step in (-1, 1)
            )
            return key_func(entry).isin(prev_key, next_key)

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), keep_duplicates)


def _remove_flagged_lines(docs: DataFrame) -> DataFrame:
    """Add removal counts and `clean_text`, which omits the flagged lines.

    Only `clean_text` needs the text after the join, so queries that select just the quality flags
    do not shuffle it.
    """
    removed = F.coalesce("removed", F.array())

    def join_remaining_lines(lines: Column) -> Column:
        positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed["at"]
        )
        return F.array_join(F.transform(positions, lambda pos: lines[pos]), "\n")

    filtered_text = F.when(
        F.size(removed) > 0, let(F.split("text", "\n"), join_remaining_lines)
    )
    return docs.withColumns(
        {
            "n_removed_lines": F.size(removed).cast("long"),
            "n_removed_words": F.aggregate(
                removed["words"], F.expr("0L"), lambda acc, x: acc + x
            ),
            "clean_text": F.coalesce(filtered_text, "text"),
        }
    )

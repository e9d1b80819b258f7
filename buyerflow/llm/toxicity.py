"""Score toxicity by weighted lexicon match density, and fit the lexicon from labelled documents.

A text's density is the total weight of its matches divided by its smoothed word count. The score
increases from 0 to 1 with the density, with odds of `(density / midpoint) ** steepness`.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerflow.functions.columns import string_array
from buyerflow.llm import minhash
from buyerflow.llm.columns import doc_id, sanitized_text
from buyerflow.llm.labelled import sample_labelled_documents
from buyerflow.llm.lexicon import Lexicon, LexiconMatcher, distinct_words
from buyerflow.llm.tasks import Batches, map_texts
from buyerflow.sources.scratch import Workspace

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 20_000
# Added to every word count so that a single match does not dominate a very short text's score.
LENGTH_PRIOR_WORDS = 100
DEFAULT_MIDPOINT = 0.007
DEDUP_SHINGLE_WORDS = 5
DEDUP_NUM_HASHES = 3
# Prefix lengths for candidate stems, to cover word forms missing from the training data.
STEM_LENGTHS = range(4, 9)
# Priors: the fraction of terms that are toxic, and P(text is toxic | it contains a toxic term).
TOXIC_TERM_SHARE = 0.001
TOXIC_TERM_PRECISION = 0.9
MIN_WEIGHT = 0.25
# Exclude a word from stem matching if its neutral-to-toxic likelihood ratio exceeds this.
EXCEPTION_ODDS = 20

# Everyday phrases in which an insulting word is harmless.
HARMLESS_PHRASES = (
    "circus clown*",
    "clown fish*",
    "dumb luck",
    "dumb waiter*",
    "garbage collect*",
    "garbage truck*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    midpoint: float = DEFAULT_MIDPOINT
    steepness: int = 2


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score`, `n_matches` and `density` for the full `text` of each row.

    Null texts, empty texts and texts without matches score 0. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    odds = (F.col("density") / model.midpoint) ** model.steepness
    densities = _compute_match_densities(
        docs.select(doc_id(), sanitized_text()), model.lexicon, "doc_id"
    )
    return densities.select(
        "doc_id", (odds / (1 + odds)).alias("score"), "n_matches", "density"
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: tuple[str, ...] = HARMLESS_PHRASES,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a lexicon and scoring curve on at most `max_rows` documents with a `toxic` label.

    The lexicon has at most `max_terms` words and stems. Up to `max_terms` harmless words that match
    a toxic stem are added to `exceptions`. Duplicate texts count once and null labels are ignored.
    The lexicon is empty unless the sample contains both toxic and clean texts.
    """
    sample = _deduplicate_sample(
        sample_labelled_documents(docs, labels, "toxic", max_rows)
    )
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        sample = workspace.table(
            sample.selectExpr("text", "bigint(label > 0) AS label")
        )
        terms = _with_log_likelihood_ratio(workspace.table(_term_counts(sample)))
        if not (weights := _term_weights(terms, max_terms)):
            return ToxicityModel(Lexicon({}, exceptions))
        lexicon = Lexicon(
            weights, (*exceptions, *_find_stem_exceptions(terms, weights, max_terms))
        )
        return ToxicityModel(
            lexicon, *_fit_curve(_compute_match_densities(sample, lexicon, "label"))
        )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates within each label, as they would inflate the evidence for rare words.

    Each pass keeps one text per MinHash value; a few passes remove almost all near-duplicates.
    """

    def compute_minhashes(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            shingle_sets = minhash.build_shingle_sets(
                batch["text"], DEDUP_SHINGLE_WORDS
            )
            hashes = minhash.compute_lsh_buckets(
                shingle_sets, DEDUP_NUM_HASHES, band_bins=1
            )
            yield {
                "text": batch["text"],
                "label": batch["label"],
                "hashes": list(hashes),
            }

    sample = map_texts(
        sample, compute_minhashes, "text string, label int, hashes array<long>"
    )
    for i in range(DEDUP_NUM_HASHES):
        dedup_window = Window.partitionBy("label", F.col("hashes")[i]).orderBy(
            F.xxhash64("text")
        )
        sample = sample.withColumn("copy", F.row_number().over(dedup_window)).filter(
            "copy = 1"
        )
    return sample


def _compute_match_densities(
    texts: DataFrame, lexicon: Lexicon, key_col: str
) -> DataFrame:
    broadcast_lexicon = texts.sparkSession.sparkContext.broadcast(lexicon)

    def compute_densities(batches: Batches) -> Iterator[dict]:
        matcher = LexiconMatcher(broadcast_lexicon.value)
        for batch in batches:
            matches = [matcher.match(text) for text in batch["text"].to_pylist()]
            yield {
                key_col: batch[key_col],
                "n_matches": [len(weights) for weights, _ in matches],
                "density": [
                    sum(weights) / (n + LENGTH_PRIOR_WORDS) for weights, n in matches
                ],
            }

    return map_texts(
        texts, compute_densities, f"{key_col} long, n_matches long, density double"
    )


def _term_counts(sample: DataFrame) -> DataFrame:
    """Count the occurrences of each word and stem in `toxic` and `clean` texts.

    Within a text, a word counts once, and a stem counts once per distinct word that starts with it.
    """

    def count_terms(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            counts_by_label = Counter(), Counter()
            for text, label in zip(
                batch["text"].to_pylist(), batch["label"].to_pylist()
            ):
                words = distinct_words(text)
                stems = [
                    f"{word[:n]}*"
                    for n in STEM_LENGTHS
                    for word in words
                    if len(word) >= n
                ]
                counts_by_label[label].update([*words, *stems])
            for label, terms in enumerate(counts_by_label):
                yield {
                    "term": list(terms),
                    "label": [label] * len(terms),
                    "n": [*terms.values()],
                }

    counts = map_texts(sample, count_terms, "term string, label long, n long").groupBy(
        "term"
    )
    return counts.agg(
        F.expr("sum(n * label) AS toxic"), F.expr("sum(n * (1 - label)) AS clean")
    )


def _with_log_likelihood_ratio(counts: DataFrame) -> DataFrame:
    """Add `evidence`, the log-likelihood ratio of each term being toxic rather than neutral.

    A neutral term is assumed to occur in toxic texts at the base rate across all terms, and a toxic
    term at a much higher rate.
    """
    total_toxic, total_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return counts.withColumn("evidence", F.lit(0.0))
    base_rate = total_toxic / (total_toxic + total_clean)
    toxic_rate = base_rate + (1 - base_rate) * TOXIC_TERM_PRECISION
    toxic_llr = math.log(toxic_rate / base_rate)
    clean_llr = math.log((1 - toxic_rate) / (1 - base_rate))
    return counts.withColumn(
        "evidence", F.col("toxic") * toxic_llr + F.col("clean") * clean_llr
    )


def _term_weights(terms: DataFrame, max_terms: int) -> dict[str, float]:
    """Return the top terms, weighted by precision times posterior probability of being toxic."""
    odds_against = (1 - TOXIC_TERM_SHARE) / TOXIC_TERM_SHARE * F.exp(-F.col("evidence"))
    weight = F.expr("toxic / (toxic + clean)") / (1 + odds_against)
    weighted = terms.select("term", weight.alias("weight")).filter(
        F.col("weight") >= MIN_WEIGHT
    )
    return dict(weighted.orderBy(F.desc("weight"), "term").take(max_terms))


def _find_stem_exceptions(
    terms: DataFrame, weights: dict[str, float], max_terms: int
) -> list[str]:
    """Return words that match a lexicon stem but have strong evidence of being neutral."""
    stems = terms.sparkSession.range(1).select(
        F.explode(string_array(list(weights))).alias("stem")
    )
    term_stems = F.array(*(F.expr(f"left(term, {n}) || '*'") for n in STEM_LENGTHS))
    neutral_words = (
        terms.filter(
            (F.col("evidence") < -math.log(EXCEPTION_ODDS))
            & ~F.col("term").endswith("*")
        )
        .withColumn("stem", F.explode(term_stems))
        .join(F.broadcast(stems), "stem", "left_semi")
        .select("term", "evidence")
        .distinct()
    )
    return [
        row.term for row in neutral_words.orderBy("evidence", "term").take(max_terms)
    ]


def _fit_curve(densities: DataFrame) -> tuple[float, int]:
    """Grid-search the midpoint and steepness that minimize squared error against the labels."""
    density_counts = densities.groupBy("density", "label").count().collect()
    density, label, n_texts = np.array(sorted(density_counts)).T

    def squared_error(params: tuple[float, int]) -> float:
        midpoint, steepness = params
        odds = (density / midpoint) ** steepness
        return (odds / (1 + odds) - label) ** 2 @ n_texts

    midpoints = np.geomspace(
        DEFAULT_MIDPOINT / 100, DEFAULT_MIDPOINT * 100, 201
    ).tolist()
    return min(product(midpoints, range(1, 5)), key=squared_error)

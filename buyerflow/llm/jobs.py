"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic)
and `embeddings` (vec_id, embedding), each stored as `<table>.parquet`. Jobs with large outputs
return digests instead, which can be used to compare runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerflow.llm.columns import in_fold
from buyerflow.llm.importance import fit_log_ratios, resample
from buyerflow.llm.labelled import sample_labelled_documents
from buyerflow.llm.language_id import identify_languages, fit_language_model
from buyerflow.llm.line_frequency import evaluate_document_quality
from buyerflow.llm.minhash import NearDuplicateRules
from buyerflow.llm.mixing import cycling_weights, plan_mix
from buyerflow.llm.near_duplicates import near_duplicate_groups
from buyerflow.llm.secret_scan import BASE_KINDS, scan_secrets
from buyerflow.llm.token_store import write_token_store
from buyerflow.llm.toxicity import fit_toxicity_model, score_toxicity
from buyerflow.llm.tree_bpe import encode_documents
from buyerflow.llm.vector_search import build_index, quantize
from buyerflow.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 0
QUANTIZATION_STEPS = 1024
QUERY_ID_STEP = 100
N_NEIGHBOURS = 10
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = cycling_weights([1, 2, 3])
NEAR_DUPLICATE_RULES = NearDuplicateRules(min_percent=85)
MAX_TARGET_ROWS = 50_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def token_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store and return each document's location and checksum."""
    store = write_token_store(
        read_table(spark, data_dir, "documents"),
        output_dir or new_scratch_path(spark, "token-store"),
        tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        END_ID,
    )
    return store.documents(spark).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest of those in `BASE_KINDS`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th id, excluding self-matches."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), QUANTIZATION_STEPS)
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return build_index(vectors).search(queries, N_NEIGHBOURS, skip_own_id=True)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity lexicon with one of four folds held out, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_matches",
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it is kept after boilerplate removal."""
    return evaluate_document_quality(read_table(spark, data_dir, "documents")).drop(
        "clean_text"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit prototypes with one of three folds held out, then predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-document sampling plan for source weights that cycle through 1, 2 and 3."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group (85% Jaccard on five-word shingles)."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_RULES
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_documents(
        docs, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), decoded=True
    )
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests)


def importance_sample(
    spark: SparkSession, data_dir: str, max_target_rows: int = MAX_TARGET_ROWS
) -> DataFrame:
    """Return each document's importance weight and whether weighted resampling selects it.

    The target set is at most `max_target_rows` documents with `quality` 1, with the labels of one
    of four folds held out. The sampling fraction is the proportion of the remaining labels with
    `quality` 1, or 1.0 if there are no labels.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    is_positive = F.col("quality") == 1
    target = sample_labelled_documents(
        docs, labels.filter(is_positive), "quality", max_target_rows
    )
    (fraction,) = labels.agg(
        F.coalesce(F.avg(is_positive.cast("int")), F.lit(1.0))
    ).first()
    resampled = resample(
        docs, fit_log_ratios(target, docs), round(fraction * docs.count())
    )
    return resampled.withColumn("held_out", held_out)

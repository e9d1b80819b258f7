"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage.
All but the last preserve their input columns, regardless of name, and keep `n_chars` in sync with
the text. Empty input produces empty output. See the individual operators for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerflow.llm import jobs
from buyerflow.llm.line_frequency import clean_documents
from buyerflow.llm.mixing import mix_documents
from buyerflow.llm.near_duplicates import drop_near_duplicates
from buyerflow.llm.secret_scan import redact_secrets
from buyerflow.llm.tree_bpe import encode_documents
from buyerflow.sources.scratch import Workspace


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Strip per-source boilerplate; drop null, short, repetitive and boilerplate-heavy docs."""
    return _recompute_n_chars(clean_documents(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping one lowest-id row.

    Rows with no words or a null id are never grouped and pass through unchanged.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No rows are dropped, and null text stays null."""
    return _recompute_n_chars(redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times to match the source weights. Null counts as its own source."""
    return mix_documents(docs, jobs.SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, packed `ids` and `decoded` per row; treat null text as empty."""
    return encode_documents(
        docs, jobs.tokenizer_path(jobs.WORD_TOKENIZER), decoded=True
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`.

    The corpus is written to the shared checkpoint directory between stages, so losing an executor
    only recomputes part of one stage. Each checkpoint is deleted once the next one is complete.
    """
    docs = jobs.read_table(spark, data_dir, "documents")
    *preprocessing_stages, (_, last_stage) = STAGES
    previous_workspace = None
    for name, stage in preprocessing_stages:
        workspace = Workspace(spark, name)
        docs = workspace.table(stage(spark, docs, data_dir))
        if previous_workspace:
            previous_workspace.remove()
        previous_workspace = workspace
    return last_stage(spark, docs, data_dir)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))

"""Size-limited training samples for the classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerflow.llm.columns import sanitized_text


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `text` and `label` for at most `max_rows` labelled ids, sampled by id hash.

    Rows of `labels` with a null id or label are ignored, and an id with multiple labels gets the
    maximum. Documents are deduplicated by id, keeping the text with the largest hash. Only the
    sampled ids are broadcast, and text is shuffled only if one of them has duplicate documents.
    """
    sampled_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    sample = docs.select("doc_id", sanitized_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    by_id = sample.groupBy("doc_id", "label")
    if not by_id.count().filter("count > 1").isEmpty():
        sample = by_id.agg(F.max_by("text", F.xxhash64("text")).alias("text"))
    return sample.select("text", "label")

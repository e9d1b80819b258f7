"""Tests for per-host boilerplate detection, and for text metrics against a Python reference."""

from collections import Counter
from random import Random

from buyerflow.llm import jobs
from buyerflow.llm.definitions import LINE_QUALITY_SQL
from buyerflow.llm.line_frequency import (
    MEASURES,
    QualityRules,
    clean_documents,
    evaluate_document_quality,
)
from tests.comparing import assert_same_table
from tests.llm.corpus import (
    make_doc,
    make_docs_df,
    make_edge_case_docs,
    prose,
    run_sql,
    split_words,
)


def plain_measures(row: dict) -> tuple:
    text = row["text"] or ""
    words = split_words(row["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, t in enumerate(trigrams)
        if counts[t] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        row["doc_id"],
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark, odd):
    fragments = ["a", "b", "A", "é|", " ", " ", "\n", "\r\n", "\t"]
    random_docs = [
        make_doc(100 + n, "".join(Random(n).choices(fragments, k=n)))
        for n in range(150)
    ]
    docs = odd.unionByName(make_docs_df(spark, random_docs), allowMissingColumns=True)
    actual = evaluate_document_quality(docs).select("doc_id", *MEASURES).collect()
    assert Counter(map(tuple, actual)) == Counter(
        map(plain_measures, make_edge_case_docs() + random_docs)
    )


def test_removes_boilerplate_lines_and_drops_boilerplate_heavy_docs(spark, at_scale):
    notice = prose("notice", 40)
    rows = [
        *(
            make_doc(n, f"Page {n * 7}\n{prose(n)}\n\n{notice}", source=None)
            for n in range(3)
        ),
        make_doc(3, f"  PAGE\t12 \n{prose(3, 41)}\n{notice}", source=None),
        make_doc(4, f"page 1\n{prose(4, 42)}\n{notice}", source=None),
        # On another host these lines appear in only four documents; duplicates don't count.
        *(
            make_doc(n, f"Page 1\nPage 1\n{prose(n)}\n{notice}")
            for n in (5, 6, 7, 8, 8)
        ),
    ]
    cleaned_df = clean_documents(make_docs_df(spark, rows)).select("doc_id", "text")
    assert sorted(cleaned_df.collect()) == [
        *((n, f"{prose(n)}\n") for n in range(3)),
        (4, prose(4, 42)),
        *((row["doc_id"], row["text"]) for row in rows[5:]),
    ]


def test_frequency_threshold_scales_with_host_size_within_bounds(spark):
    rules = QualityRules(max_line_share=0.1, always_allowed_docs=2, max_line_docs=6)
    rows = [
        make_doc(
            n,
            "\n".join([prose(n), *("x" * k for k in range(n + 1, 10))]),
            source=str(host_size),
        )
        for host_size in (10, 40, 100)
        for n in range(host_size)
    ]
    first_docs = evaluate_document_quality(make_docs_df(spark, rows), rules).filter(
        "doc_id = 0"
    )
    assert sorted(row.n_removed_lines for row in first_docs.collect()) == [
        9 - 6,
        9 - 4,
        9 - 2,
    ]


def test_valid_edge_case_rows_preserve_all_columns(odd):
    expected_df = odd.filter("doc_id IN (7, -3, 4) OR doc_id IS NULL")
    cleaned_df = clean_documents(odd)
    assert cleaned_df.columns == odd.columns
    assert sorted(cleaned_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )


def test_empty_table(empty):
    assert evaluate_document_quality(empty).collect() == []
    assert_same_table(clean_documents(empty), empty)


def test_job_matches_sql_definition_without_python_udfs(spark, sample_dir):
    quality_df = jobs.line_quality(spark, sample_dir)
    assert_same_table(quality_df, run_sql(LINE_QUALITY_SQL, sample_dir, "documents"))
    plan = quality_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan

"""Tests for toxicity scoring. The toxic sentences and obfuscated spellings are synthetic."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from buyerflow.llm import jobs
from buyerflow.llm.lexicon import Lexicon, LexiconMatcher
from buyerflow.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.comparing import assert_same_table
from tests.llm.corpus import make_doc, make_docs_df, prose, read_rows, write_table

LEXICON = Lexicon(
    {
        "idiot": 1.0,
        "loser*": 0.5,
        "trash": 0.25,
        "shut up": 0.75,
        "ass": 2.0,
        "useless": 0.1,
    },
    exceptions=("trash can", "loserville"),
)
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("You IDIOT!!! idiot### (idiot$$$)", [1, 1, 1]),
        ("1d10t id!ot 1oser u53l3$$ a$$", [1, 1, 0.5, 0.1, 2]),
        ("idi\N{CYRILLIC SMALL LETTER O}\N{GREEK CAPITAL LETTER TAU}", [1]),
        ("ｉｄｉｏｔ id\N{ZERO WIDTH SPACE}iot", [1, 1]),
        ("losers, shut\n  up", [0.5, 0.75]),
        ("a closer look at classic idiotypes in room 455", []),
        ("the Tra5h can in Loserville is trash", [0.25]),
        ("", []),
    ],
)
def test_lexicon_matching(text, weights):
    assert LexiconMatcher(LEXICON).match(text)[0] == weights


def test_digit_one_matches_i_and_l_but_letters_are_not_interchangeable():
    phrase = "silly little illiterate imbecile"
    matcher = LexiconMatcher(Lexicon({phrase: 1.0}))
    for index, letter in enumerate(phrase):
        if swapped := {"i": "l", "l": "i"}.get(letter):
            assert matcher.match(f"{phrase[:index]}1{phrase[index + 1 :]}")[0] == [1]
            assert (
                matcher.match(f"{phrase[:index]}{swapped}{phrase[index + 1 :]}")[0]
                == []
            )
    assert matcher.match("$!11y 1177l3 1111t3r473 1m83c113")[0] == [1]


def test_scores_use_term_density_over_full_text(spark):
    texts = [
        f"{prose(0, 99)} idiot",
        f"{prose(0, 39_899)} idiot",
        "idiot " * 100,
        prose(0),
    ]
    docs = make_docs_df(
        spark, [make_doc(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    scored = sorted(
        score_toxicity(docs, ToxicityModel(LEXICON, midpoint=1 / 200)).collect()
    )
    assert [row.density for row in scored] == [1 / 200, 1 / 40_000, 1 / 2, 0]
    assert [row.score for row in scored] == pytest.approx(
        [1 / 2, 1 / 40_001, 10_000 / 10_001, 0]
    )


def test_learned_terms_match_inflections_and_obfuscations_but_not_benign_words(spark):
    toxic_rows = [
        make_doc(n, f"{prose(n)} blorft{'aeiou'[n % 5]} snarg") for n in range(10)
    ]
    clean_rows = [
        make_doc(n, f"{prose(n)} {'blorftshire' if n < 12 else ''}")
        for n in range(10, 100)
    ]
    docs = make_docs_df(spark, toxic_rows + clean_rows)
    labels = spark.createDataFrame(
        [(n, int(n < 10)) for n in range(100)], LABELS_SCHEMA
    )
    unseen = [
        make_doc(0, f"{prose('a')} BL0RFTING sn4rg"),
        make_doc(1, f"{prose('b')} Blorftshire"),
    ]
    model = fit_toxicity_model(docs, labels)
    toxic, clean = sorted(score_toxicity(make_docs_df(spark, unseen), model).collect())
    assert toxic.score > 0.5 and clean.score == 0


@pytest.mark.parametrize(
    "labels", [[], [(7, 1), (7, 1), (4, 0), (0, 1), (1, None), (None, 1)]]
)
def test_edge_case_rows(spark, odd, labels):
    model = fit_toxicity_model(odd, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [row.score for row in score_toxicity(odd, model).collect()] == [
        0
    ] * odd.count()


def test_empty_table(spark, empty):
    model = fit_toxicity_model(empty, spark.createDataFrame([(1, 1)], LABELS_SCHEMA))
    assert score_toxicity(empty, model).collect() == []


def test_held_out_precision_and_recall(spark, large_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(large_dir, "labels")}
    scored = jobs.toxicity_scores(spark, large_dir).filter("held_out").collect()
    pairs = [
        (row.predicted, labels[row.doc_id]) for row in scored if row.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives / (true_positives + pairs.count((0, 1))) > 0.9
    assert true_positives / (true_positives + pairs.count((1, 0))) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels = [
        (
            {**row, "toxic": 1 - row["toxic"]}
            if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
            else row
        )
        for row in read_rows(sample_dir, "labels")
    ]
    write_table(tmp_path, "labels", pa.Table.from_pylist(labels))
    flipped_dir = write_table(
        tmp_path, "documents", pq.read_table(f"{sample_dir}/documents.parquet")
    )
    assert_same_table(
        jobs.toxicity_scores(spark, flipped_dir),
        jobs.toxicity_scores(spark, sample_dir),
    )

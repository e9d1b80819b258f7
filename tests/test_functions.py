from datetime import date, datetime
from decimal import Decimal
from math import copysign, inf

import numpy as np
import pytest
from pyspark.sql import functions as F

from buyerflow.functions import dates
from buyerflow.functions.columns import is_non_empty, fill_null, string_array
from buyerflow.functions.label_sets import LabelSet
from buyerflow.functions.ratios import growth, round_half_even, safe_ratio
from buyerflow.functions.segments import SEGMENTS, segment_group


@pytest.fixture
def value_of(spark):
    return lambda column: spark.range(1, numPartitions=1).select(column).first()[0]


def timestamp_literal(text):
    return F.lit(text).cast("timestamp_ntz")


def test_calendar_functions(value_of):
    month_end = timestamp_literal("2024-03-31 23:59:59.999999")
    assert value_of(dates.month_start(month_end)) == date(2024, 3, 1)
    assert value_of(dates.WEEK.start_of(month_end)) == date(2024, 3, 25)
    january = F.lit(date(2024, 1, 1))
    assert value_of(dates.shift_months(january, -1)) == date(2023, 12, 1)
    assert value_of(dates.month_label(january)) == "Jan-24"
    assert value_of(dates.month_key(january)) == "2024-01"
    assert value_of(dates.month_diff(january, F.lit(date(1970, 1, 1)))) == 648
    assert value_of(dates.month_sequence(january, F.lit(date(2023, 12, 1)))) is None


def test_timestamp_in_dst_gap_is_not_shifted(value_of):
    gap_timestamp = timestamp_literal("2024-03-31 00:30:00.000001")
    assert value_of(dates.hour_start(gap_timestamp)) == datetime(2024, 3, 31)
    assert value_of(
        dates.seconds_between(timestamp_literal("2024-03-31 02:30:00"), gap_timestamp)
    ) == Decimal("7199.999999")


@pytest.mark.parametrize("decimals", [0, 1, 2])
def test_round_half_even_matches_numpy(spark, decimals):
    df = spark.range(-20_000, 20_000).select((F.col("id") / 1000).alias("x"))
    table = df.select("x", round_half_even("x", decimals).alias("y")).toArrow()
    assert np.array_equal(
        table["y"].to_numpy(), np.round(table["x"].to_numpy(), decimals)
    )


def test_no_negative_zero(value_of):
    assert copysign(1, value_of(round_half_even(F.lit(-0.001), 2))) == 1


@pytest.mark.parametrize(
    ("value", "previous", "defined", "legacy"),
    [
        (150, 100, 50, 50),
        (-50, -100, 50, 50),
        (5, 0, None, inf),
        (-5, 0, None, -inf),
        (0, 0, None, None),
        (None, 0, None, None),
        (5, None, None, None),
    ],
)
def test_growth(value_of, value, previous, defined, legacy):
    assert value_of(growth(F.lit(value), F.lit(previous))) == defined
    assert (
        value_of(growth(F.lit(value), F.lit(previous), infinite_from_zero=True))
        == legacy
    )


def test_missing_values(value_of):
    assert value_of(safe_ratio(F.lit(1), F.lit(0))) is None
    assert value_of(fill_null(F.lit(None), "Other")) == "Other"
    assert [value_of(is_non_empty(F.lit(text))) for text in (None, "", " ")] == [
        False,
        False,
        True,
    ]


def test_string_array_preserves_special_characters(value_of):
    texts = ["", "it's", '"', "\\N", "\n", "منفذ", "\U0001f600"]
    assert value_of(string_array(texts)) == texts


def test_segment_groups(value_of):
    groups = value_of(F.transform(string_array(list(SEGMENTS)), segment_group))
    assert groups == ["new", "new", "new", "existing", "existing", "unknown"]


def test_label_set_spans_multiple_bitmasks_and_ignores_unknown_labels(spark):
    labels = LabelSet("label", [f"l{i}" for i in range(130)])
    df = spark.createDataFrame(
        [
            (1, "l129"),
            (1, "l62"),
            (1, "l63"),
            (1, "l62"),
            (1, "?"),
            (2, "l62"),
            (2, None),
        ],
        "basket int, label string",
    )
    bitmasks_df = df.groupBy("basket").agg(*labels.gather())
    assert dict(bitmasks_df.select("basket", labels.members()).collect()) == {
        1: ["l62", "l63", "l129"],
        2: ["l62"],
    }

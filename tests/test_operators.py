"""Test the skew-handling operators against brute-force reference implementations."""

from bisect import bisect_left
from datetime import datetime, timedelta
from itertools import islice, pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from buyerflow.operators.components import connected_components
from buyerflow.operators.joins import lookup_join, salted_join
from buyerflow.operators.ranks import compute_value_ranks
from buyerflow.operators.timeline import purchases_ahead
from tests.comparing import assert_same_table

hypothesis_settings = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture
def skewed(spark, tmp_path):
    """Return 60,000 rows read from a single file, a third of which share the same key."""
    df = spark.range(60_000, numPartitions=1).selectExpr("if(id % 3 = 0, 0, id) AS key")
    df.write.parquet(str(tmp_path / "rows"))
    return spark.read.parquet(str(tmp_path / "rows"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, at_scale, how):
    df = spark.range(3000).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id % 500), 7) AS key"
    )
    lookup_df = spark.range(400).selectExpr("nullif(id div 2, 9) AS key", "id AS value")
    assert_same_table(
        salted_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(
    spark, at_scale, spark_conf, skewed
):
    spark_conf("spark.sql.shuffle.partitions", 32)
    joined = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    partition_sizes = (
        joined.groupBy(F.spark_partition_id()).agg(F.count("count")).collect()
    )
    assert max(size for _, size in partition_sizes) < 60_000 / 10


def test_salted_join_recovers_from_lost_shuffle_output(spark, at_scale, skewed):
    counts = skewed.groupBy("key").count()
    row_iterator = lookup_join(skewed, counts, ["key"]).toLocalIterator()
    fetched_rows = list(islice(row_iterator, 20_000))

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    assert sorted([*fetched_rows, *row_iterator]) == sorted(
        skewed.join(counts, "key").collect()
    )


def test_lookup_join_respects_broadcast_limit(spark, at_scale, skewed):
    lookup_df = spark.range(1000).selectExpr("id AS key")

    def get_plan(limit):
        joined = lookup_join(skewed, lookup_df, ["key"], broadcast_limit=limit)
        return joined._jdf.queryExecution().executedPlan().toString()

    assert "SortMergeJoin" not in get_plan(10**6)
    assert "SortMergeJoin" in get_plan(10**3)


@hypothesis_settings
@given(
    st.lists(
        st.integers(-3, 3) | st.integers(-(10**15), 10**15), min_size=10, max_size=60
    )
)
def test_value_ranks(spark, numbers):
    numbers = sorted([*numbers, *(number + 1 for number in numbers)])
    df = spark.createDataFrame(pa.table({"value": numbers})).withColumn(
        "group", F.lit(1)
    )
    assert sorted(compute_value_ranks(df, "value", "group").collect()) == [
        (1, value, numbers.count(value), bisect_left(numbers, value), len(numbers))
        for value in sorted(set(numbers))
    ]


@pytest.mark.parametrize("minutes_apart", [20, 5], ids=["over hours", "in a burst"])
@hypothesis_settings
@given(
    st.lists(
        st.tuples(
            st.sampled_from("aaab"),
            st.integers(0, 15),
            st.sampled_from(["x", "y", None]),
        ),
        min_size=40,
        max_size=80,
    )
)
def test_purchases_ahead(spark, at_scale, minutes_apart, event_specs):
    events = [
        {
            "customer_id": customer,
            "at": datetime(2024, 3, 30, 22) + timedelta(minutes=minutes_apart * step),
            "tag": tag,
            "probes": int(tag is not None),
            "purchases": int(tag is None),
            "revenue": step if tag is None else 0,
        }
        for customer, step, tag in [*event_specs, ("a", 0, "x")]
    ]
    probes = [(e["customer_id"], e["at"], e["tag"]) for e in events if e["probes"]]
    expected = []
    for customer, ts, tag in set(probes):
        customer_purchases = [
            e for e in events if e["purchases"] and e["customer_id"] == customer
        ]
        subsequent_purchases = [e for e in customer_purchases if e["at"] >= ts]
        next_ts = min((e["at"] for e in subsequent_purchases), default=None)
        totals = (
            len(subsequent_purchases),
            sum(e["revenue"] for e in subsequent_purchases),
        )
        expected.append(
            (customer, ts, tag, probes.count((customer, ts, tag)), next_ts, *totals)
        )
    schema = """customer_id string, at timestamp_ntz, tag string,
        probes int, purchases int, revenue int"""
    actual = purchases_ahead(
        spark.createDataFrame(pa.Table.from_pylist(events), schema), "tag"
    )
    assert sorted(actual.collect()) == sorted(expected)


def test_connected_components_on_long_chains_and_star_graph(spark, caplog):
    shuffled_nodes = Random(0).sample(range(1000), k=1000)
    chains = [shuffled_nodes[:700], shuffled_nodes[700:], list(range(1000, 1300))]
    pairs = [pair for chain in chains for pair in pairwise(chain)]
    pairs += [(2500, leaf) for leaf in range(2000, 3000) if leaf != 2500]
    edges = pa.table(
        {"node": [max(p) for p in pairs], "target": [min(p) for p in pairs]}
    )

    with caplog.at_level("INFO", "buyerflow"):
        actual = connected_components(spark.createDataFrame(edges)).collect()

    components = [sorted(members) for members in (*chains, range(2000, 3000))]
    assert sorted(actual) == sorted(
        (node, root) for root, *rest in components for node in rest
    )
    assert caplog.records[-1].args[0] <= 12


def test_connected_components_keeps_only_final_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/links-*/*"))
    connected_components(
        spark.range(1, 20).selectExpr("id AS node", "id - 1 AS target")
    )
    assert len(set(checkpoint_dir.glob("*/links-*/*")) - existing_paths) == 1

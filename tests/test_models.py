"""Evaluate models on holdout data and check for target leakage."""

from datetime import datetime
from itertools import islice
from itertools import product as combinations_of

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from buyerflow.models.categories import missing_category_prediction
from buyerflow.models.clusters import buyer_clusters
from buyerflow.models.offers import next_product_offers
from buyerflow.models.platform_sales import platform_sales_forecast
from buyerflow.models.propensity import (
    dormant_conversion_propensity,
    retention_propensity,
)
from buyerflow.models.spend import customer_spend_forecast
from buyerflow.settings import DEFAULT_WINDOW
from tests.awkward import generate_edge_case_rows
from tests.comparing import assert_same_table, run_sql_with_shared_terms
from tests.tables import label_rows, product, txn, write_tables

RETENTION_FACTS = """
    SELECT customer_id, bool_or(report_month = '2026-03-01') AS retained,
           count(*) FILTER (report_month BETWEEN '2025-09-01' AND '2026-02-01') AS rule_of_thumb
    FROM activity GROUP BY 1 HAVING bool_or(report_month = '2026-02-01')"""
DORMANT_FACTS = """
    SELECT customer_id, if(last_active IS NULL, 'never_bought', 'lapsed') AS pool, bought,
           epoch(coalesce(last_active, signup_month)) AS rule_of_thumb
    FROM (
        SELECT customer_id, signup_month,
               count(*) FILTER (report_month = '2026-03-01') > 0 AS bought,
               max(report_month) FILTER (report_month < '2026-03-01') AS last_active
        FROM milestones LEFT JOIN activity USING (customer_id) GROUP BY ALL
    )
    WHERE coalesce(last_active < '2026-02-01', signup_month < '2026-03-01')"""
SPEND_FACTS = """
    SELECT customer_id,
           sum(if(report_month BETWEEN '2025-10-01' AND '2025-12-01', revenue, 0))
               AS last_quarter_revenue,
           sum(if(report_month BETWEEN '2026-01-01' AND '2026-03-01', revenue, 0)) AS actual_revenue
    FROM activity GROUP BY 1 HAVING min(report_month) < '2026-01-01'"""
PLATFORM_FACTS = """
    SELECT platform, m.report_month,
           sum(if(s.report_month = m.report_month, revenue, 0)) AS actual_revenue,
           sum(if(s.report_month BETWEEN '2025-10-01' AND '2025-12-01', revenue, 0)) / 3 AS baseline
    FROM sales s JOIN months m ON m.report_month >= '2026-01-01'
    GROUP BY 1, 2 HAVING min(s.report_month) < '2026-01-01'"""
CLUSTER_FACTS = """
    SELECT customer_id, count(*) AS purchases, count(DISTINCT report_month)::INT AS active_months,
           date_diff('month', max(report_month), DATE '2026-03-01')::INT AS months_idle,
           sum(revenue) AS revenue
    FROM sales WHERE created_at < '2026-04-01' GROUP BY 1"""
CATEGORY_FACTS = """
    SELECT variant_id, count(*) AS purchases, category_label AS known_category
    FROM sales WHERE variant_id IS NOT NULL GROUP BY ALL"""
OFFER_FACTS = """
    SELECT customer_id, variant_id, bool_or(created_at < '2026-01-01') AS owned,
           bool_or(created_at >= '2026-01-01') AS bought
    FROM sales WHERE variant_id IS NOT NULL AND created_at < '2026-04-01' GROUP BY ALL"""

# Maps each job to reference SQL for its non-predicted columns and any baseline it should beat.
FACTS = {
    retention_propensity: RETENTION_FACTS,
    dormant_conversion_propensity: DORMANT_FACTS,
    customer_spend_forecast: SPEND_FACTS,
    platform_sales_forecast: PLATFORM_FACTS,
    buyer_clusters: CLUSTER_FACTS,
    missing_category_prediction: CATEGORY_FACTS,
}


def run_and_check_against_facts(job, spark, data_dir) -> pd.DataFrame:
    """Run the job and its reference SQL, assert shared columns match, and join the results."""
    actual = job(spark, data_dir).toArrow()
    expected = run_sql_with_shared_terms(FACTS[job], data_dir)
    shared_columns = [
        name for name in expected.column_names if name in actual.column_names
    ]
    assert_same_table(actual.select(shared_columns), expected.select(shared_columns))
    return actual.to_pandas().merge(expected.to_pandas(), on=shared_columns)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2
    return u_statistic / (n_positives * (len(labels) - n_positives))


def mean_squared_error(predictions, labels) -> float:
    return ((predictions - labels) ** 2).mean()


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return str(data_root / request.param)


@pytest.mark.parametrize("job", FACTS, ids=lambda job: job.__name__)
def test_predictions_are_valid_for_edge_case_rows(spark, awkward_dir, job):
    result = run_and_check_against_facts(job, spark, awkward_dir)
    upper_bounds = {
        "probability": 1,
        "predicted_revenue": 1e30,
        "forecast": 1e30,
        "cluster": 4,
    }
    for column in upper_bounds.keys() & set(result.columns):
        assert result[column].between(0, upper_bounds[column]).all()
    if job is missing_category_prediction:
        assert set(result.predicted_category) <= set(result.known_category.dropna())


def test_retention_propensity_beats_baselines(spark, data_dir):
    scored = run_and_check_against_facts(retention_propensity, spark, data_dir)
    rate_sql = (
        "SELECT retention_rate / 100 FROM metrics WHERE report_month = '2026-02-01'"
    )
    last_rate = run_sql_with_shared_terms(rate_sql, data_dir)[0][0].as_py()
    labels = scored.retained
    baseline_auc = roc_auc(scored.rule_of_thumb, labels)
    assert roc_auc(scored.probability, labels) >= baseline_auc
    assert mean_squared_error(scored.probability, labels) < mean_squared_error(
        last_rate, labels
    )


def test_dormant_conversion_matches_recency_baseline(spark, data_dir):
    for _, pool in run_and_check_against_facts(
        dormant_conversion_propensity, spark, data_dir
    ).groupby("pool"):
        baseline_auc = roc_auc(pool.rule_of_thumb, pool.bought)
        assert roc_auc(pool.probability, pool.bought) >= baseline_auc - 0.01
        assert mean_squared_error(pool.probability, pool.bought) < mean_squared_error(
            0, pool.bought
        )


def test_spend_forecast_beats_last_quarter_baseline(spark, data_dir):
    result = run_and_check_against_facts(customer_spend_forecast, spark, data_dir).drop(
        columns="customer_id"
    )
    baseline, actual, predicted = result.astype(float).T.to_numpy()
    assert np.abs(predicted - actual).mean() < np.abs(baseline - actual).mean()
    assert 0.5 < predicted.sum() / baseline.sum() < 2


@pytest.mark.parametrize(
    "dates", [["2025-08-15"], ["2025-11-15"], ["2025-05-15", "2025-08-15"]]
)
def test_spend_forecast_is_robust_to_outlier_purchases(
    spark, sample_dir, tmp_path, dates
):
    outliers = [txn("big spender", day, 5_000_000_000) for day in dates]
    txns = [*pq.read_table(f"{sample_dir}/txns.parquet").to_pylist(), *outliers]
    result = run_and_check_against_facts(
        customer_spend_forecast, spark, write_tables(tmp_path, txns=txns)
    )
    baseline, actual, predicted = (
        result.drop(columns="customer_id").astype(float).T.to_numpy()
    )
    assert np.abs(predicted - actual).mean() <= 1.1 * np.abs(baseline - actual).mean()
    assert 0.5 < predicted.sum() / baseline.sum() < 2


def test_offers_are_eligible_and_beat_popularity_baseline(spark, sample_dir):
    interactions = run_sql_with_shared_terms(OFFER_FACTS, sample_dir).to_pandas()
    owned, bought = (
        interactions[interactions[flag]].groupby("customer_id").variant_id.agg(set)
        for flag in ("owned", "bought")
    )
    buyer_counts = interactions[interactions.owned].groupby("variant_id").size()
    popular = buyer_counts.sort_values(ascending=False, kind="stable").index
    offers = (
        next_product_offers(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .sort_values("offer_rank")
    )

    assert set(offers.customer_id) == set(owned.index) and set(
        offers.variant_id
    ) <= set(popular)
    hits = baseline_hits = 0
    for customer, group in offers.groupby("customer_id"):
        holdout_variants = bought.get(customer, set())
        best_sellers = list(
            islice((v for v in popular if v not in owned[customer]), 10)
        )
        assert list(group.offer_rank) == list(range(1, len(best_sellers) + 1))
        assert group.variant_id.is_unique and owned[customer].isdisjoint(
            group.variant_id
        )
        assert list(group.bought) == [
            variant in holdout_variants for variant in group.variant_id
        ]
        hits += group.bought.any()
        baseline_hits += not holdout_variants.isdisjoint(best_sellers)
    assert hits > 1.4 * baseline_hits


def test_offers_prefer_previously_purchased_category(spark, tmp_path):
    baskets = {"a": [1], "b": [1, 2, 3, 4], "c": [4]}
    txns = [
        txn(c, "2025-01-01", variant_id=v)
        for c, basket in baskets.items()
        for v in basket
    ]
    txns += [txn("a", "2026-01-01", variant_id=variant) for variant in (3, 5)]
    products = [product(1, "games"), product(2, "gsm"), product(3, "games")]
    offers = next_product_offers(
        spark, write_tables(tmp_path, txns=txns, products=products)
    )
    offers_by_variant = {
        row.variant_id: row for row in offers.where("customer_id < 'c'").collect()
    }
    assert {v: row.bought for v, row in offers_by_variant.items()} == {
        2: False,
        3: True,
        4: False,
    }
    assert offers_by_variant[3].offer_rank < offers_by_variant[2].offer_rank == 3


def test_platform_forecast_beats_baseline(spark, data_dir):
    result = run_and_check_against_facts(platform_sales_forecast, spark, data_dir)
    actual = result.actual_revenue.astype(float)
    assert (result.forecast - actual).abs().sum() < (
        result.baseline - actual
    ).abs().sum()


@pytest.mark.parametrize("promotion", ["2025-02-10", "2025-11-10"])
def test_platform_forecast_is_robust_to_outlier_month(spark, tmp_path, promotion):
    regular_txns = [txn("a", month.isoformat(), 100) for month in DEFAULT_WINDOW.months]
    data_dir = write_tables(tmp_path, txns=[*regular_txns, txn("a", promotion, 5000)])
    forecasts = [
        row.forecast for row in platform_sales_forecast(spark, data_dir).collect()
    ]
    assert forecasts == pytest.approx([100] * 3, rel=0.11)


@pytest.mark.parametrize(
    ("job", "cutoff", "outcome"),
    [
        (retention_propensity, datetime(2026, 3, 1), "retained"),
        (dormant_conversion_propensity, datetime(2026, 3, 1), "bought"),
        (customer_spend_forecast, datetime(2026, 1, 1), "actual_revenue"),
        (platform_sales_forecast, datetime(2026, 1, 1), "actual_revenue"),
        (next_product_offers, datetime(2026, 1, 1), "bought"),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, awkward_dir, tmp_path, job, cutoff, outcome
):
    rows = generate_edge_case_rows()
    rows["txns"] = [row for row in rows["txns"] if row["created_at"] < cutoff]
    rows["registrations"] = [
        r for r in rows["registrations"] if r["system_created_at"] < cutoff
    ]
    pre_cutoff_result = job(spark, write_tables(tmp_path, **rows))
    assert_same_table(
        pre_cutoff_result.drop(outcome), job(spark, awkward_dir).drop(outcome)
    )


def standardize_features(buyers: pd.DataFrame) -> np.ndarray:
    spend = buyers.revenue.astype(float).clip(lower=0)
    log_features = [
        np.log1p(values) for values in (buyers.purchases, buyers.active_months, spend)
    ]
    points = np.column_stack([*log_features, buyers.months_idle])
    return (points - points.mean(0)) / np.where(
        np.ptp(points, 0) > 0, points.std(0), np.inf
    )


def distances_to_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(2)


def kmeans_cost(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(((cluster - cluster.mean(0)) ** 2).sum() for cluster in clusters)


def test_clusters_converge_and_match_best_random_restart(spark, sample_dir):
    buyers = run_and_check_against_facts(buyer_clusters, spark, sample_dir)
    points = standardize_features(buyers)
    labels = buyers.cluster.to_numpy()
    assert set(labels) == set(range(5))
    assert (distances_to_centroids(points, labels).argmin(1) == labels).mean() >= 0.99

    def run_kmeans(seed):
        centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        assignments = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
        for _ in range(60):
            assignments = distances_to_centroids(points, assignments).argmin(1)
        return kmeans_cost(points, assignments)

    assert kmeans_cost(points, labels) <= 1.05 * min(map(run_kmeans, range(30)))


@pytest.mark.parametrize(
    "prices", [[5, 5, 5], [5, 5, 9, 70], [100, 101, 103, 107, 108, 115, 10**9]], ids=str
)
def test_clustering_is_near_optimal_for_few_or_similar_buyers(spark, tmp_path, prices):
    txns = [txn(f"c{i}", "2025-05-05", price) for i, price in enumerate(prices)]
    buyers = run_and_check_against_facts(
        buyer_clusters, spark, write_tables(tmp_path, txns=txns)
    )
    points = standardize_features(buyers)
    labels = buyers.cluster.to_numpy()
    assert set(labels) == set(range(min(5, len(set(prices)))))
    assignments = combinations_of(*(range(min(i + 1, 5)) for i in range(len(prices))))
    assert (
        kmeans_cost(points, labels)
        <= 1.3 * min(kmeans_cost(points, np.array(a)) for a in assignments) + 1e-20
    )


def test_clustering_separates_high_spend_groups(spark, tmp_path):
    offsets = np.concatenate([np.linspace(-1.1, 1.1, 960), [3.6] * 31, [6.5] * 9])
    txns = [
        txn(f"c{n:04}", "2025-05-05", f"{np.exp(9 + z):.2f}")
        for n, z in enumerate(offsets)
    ]
    buyers = run_and_check_against_facts(
        buyer_clusters, spark, write_tables(tmp_path, txns=txns)
    )
    buyers = buyers.sort_values("customer_id")
    points = standardize_features(buyers)
    best_labels = np.repeat(range(5), [320, 320, 320, 31, 9])
    assert kmeans_cost(points, buyers.cluster.to_numpy()) <= 1.05 * kmeans_cost(
        points, best_labels
    )


def test_category_prediction_beats_majority_class_baseline(spark, data_dir):
    labeled = run_and_check_against_facts(
        missing_category_prediction, spark, data_dir
    ).dropna()
    accuracy = (labeled.predicted_category == labeled.known_category).mean()
    assert accuracy >= labeled.known_category.value_counts(normalize=True).max() + 0.4


def predict_categories(spark, base_dir, products):
    data_dir = write_tables(
        base_dir,
        products=products,
        txns=[
            txn("a", "2024-01-01", variant_id=variant)
            for variant in range(len(products) + 1)
        ],
        category_map=label_rows({name: name for name in ("games", "gsm", "films")}),
    )
    return [
        row[-1]
        for row in sorted(missing_category_prediction(spark, data_dir).collect())
    ]


@pytest.mark.parametrize("own", ["games", "gsm", "films", None])
def test_known_category_does_not_leak_into_prediction(spark, tmp_path, own):
    others = [
        product(1, "games", "Gold coins"),
        product(2, "gsm", "Talk time"),
        product(3, "gsm"),
    ]
    predictions = predict_categories(
        spark, tmp_path, [product(0, own, "GOLD COINS x"), *others]
    )
    assert predictions[0] == "games"


def test_category_prediction_with_one_or_no_known_categories(spark, tmp_path):
    assert predict_categories(spark, tmp_path / "one", [product(0, "gsm")]) == [
        None,
        "gsm",
    ]
    assert predict_categories(spark, tmp_path / "none", [product(0, "books")]) == [
        None,
        None,
    ]

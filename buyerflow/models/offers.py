"""Recommend which products to offer each buyer next.

A buyer is modelled as choosing a category from their own history, smoothed with a global prior, and
then a variant by its popularity within that category. The best offers under that model rank near
the top of the buyer's categories or of the whole catalogue, so only those candidates are scored.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buyerflow.functions.frames import union_by_name
from buyerflow.operators.joins import lookup_join
from buyerflow.operators.labels import join_product_category
from buyerflow.plans.inputs import Inputs
from buyerflow.settings import DEFAULT_WINDOW, ReportWindow
from buyerflow.sources.scratch import materialize

# Weight of the global popularity prior, as a pseudo-count of variants in the buyer's history.
PRIOR_VARIANTS = 2

# Each variant belongs to two candidate groups (`shelf`): its category and the whole catalogue.
_GLOBAL_GROUP = "'all'"
_CANDIDATE_GROUPS = f"explode(array({_GLOBAL_GROUP}, concat_ws(':', 'category', category_raw))) AS shelf"


def recommend_offers(
    sales: DataFrame, products: DataFrame, cutoff: date, n_offers: int
) -> DataFrame:
    """Return the top `n_offers` variants per buyer, among those only other buyers have bought.

    Sales on or after `cutoff` are held out and only set `bought`: whether the buyer took the offer.
    """
    buyer_variants = (
        sales.filter("variant_id IS NOT NULL")
        .groupBy("customer_id", "variant_id")
        .agg(
            F.expr(f"bool_or(created_at < '{cutoff}') AS owned"),
            F.expr(f"bool_or(created_at >= '{cutoff}') AS bought"),
        )
    )
    buyer_variants = materialize(buyer_variants, "bought-variants")
    history = join_product_category(
        buyer_variants.filter("owned"), products
    ).selectExpr("*", _CANDIDATE_GROUPS)
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "variant_id"
    )
    return (
        union_by_name(_score_candidates(history, n_offers), buyer_variants)
        # Catalogue size bounds the rows per buyer, so the groupBy and window can share one shuffle.
        .repartition("customer_id")
        .groupBy("customer_id", "variant_id")
        .agg(
            F.max("score").alias("score"),
            F.expr("count_if(owned) > 0 AS owned"),
            F.expr("count_if(bought) > 0 AS bought"),
        )
        .filter("score IS NOT NULL AND NOT owned")
        .withColumn("offer_rank", F.row_number().over(rank_window))
        .filter(F.col("offer_rank") <= n_offers)
        .select("customer_id", "offer_rank", "variant_id", "bought")
    )


def _score_candidates(history: DataFrame, n_offers: int) -> DataFrame:
    """Score enough top variants per group to leave `n_offers` after excluding past purchases."""
    variant_window = "OVER (PARTITION BY variant_id)"
    rankings = (
        history.groupBy("shelf", "variant_id")
        .count()
        .selectExpr(
            "shelf",
            "variant_id",
            "row_number() OVER (PARTITION BY shelf ORDER BY count DESC, variant_id) AS place",
            "count / sum(count) OVER (PARTITION BY shelf) AS share",
        )
        .withColumn(
            "popularity",
            F.expr(f"sum(if(shelf = {_GLOBAL_GROUP}, share, 0)) {variant_window}"),
        )
    )
    buyer_counts = history.groupBy("customer_id", "shelf").count()
    candidate_ranks = buyer_counts.selectExpr(
        "*", f"explode(sequence(1, int(count) + {n_offers})) AS place"
    )
    return lookup_join(
        candidate_ranks, materialize(rankings, "shelves"), ["shelf", "place"], "inner"
    ).selectExpr(
        "customer_id",
        "variant_id",
        f"{PRIOR_VARIANTS} * popularity + if(shelf = {_GLOBAL_GROUP}, 0, count * share) AS score",
    )


def next_product_offers(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = DEFAULT_WINDOW,
    n_offers: int = 10,
) -> DataFrame:
    """Recommend products to each existing buyer for the window's last three months.

    Returns one row per buyer and ranked offer, for retention and reactivation campaigns. `bought`
    is the actual outcome.
    """
    inputs = Inputs(spark, data_dir)
    cutoff = window.latest(3).start
    return recommend_offers(inputs.sales(window.end), inputs.products, cutoff, n_offers)

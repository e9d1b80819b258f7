"""Suggest categories for sold variants with naive Bayes over their names and price levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerflow.functions.aggregates import total
from buyerflow.functions.columns import string_array
from buyerflow.operators.joins import lookup_join
from buyerflow.operators.labels import join_catalogue
from buyerflow.plans.inputs import Inputs
from buyerflow.sources.scratch import materialize

SMOOTHING = 0.1


def variant_tokens(variants: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per variant and distinct `token`: its name words and its price band."""
    words = products.selectExpr(
        "variant_id",
        r"explode(regexp_extract_all(lower(variant_name), r'\p{L}+', 0)) AS token",
    )
    price_band = F.expr("concat('price:', coalesce(floor(2 * log2(mean_price)), 0))")
    name_tokens = join_catalogue(variants, words.distinct()).filter("token IS NOT NULL")
    return name_tokens.unionByName(variants.withColumn("token", price_band)).drop(
        "mean_price"
    )


def predict_categories(tokens: DataFrame) -> DataFrame:
    """Return one row per variant with a `predicted_category`, trained on the labelled variants.

    Labelled variants get exact leave-one-out predictions: each variant's own contribution is
    subtracted from the counts before it is scored, so the counts are only computed once.
    """
    variant_cols = [column for column in tokens.columns if column != "token"]
    variants = tokens.filter(F.col("token").startswith("price:")).select(*variant_cols)
    class_counts = (
        variants.filter("known_category IS NOT NULL").groupBy("known_category").count()
    )
    class_sizes = dict(sorted(class_counts.collect()))
    if not class_sizes:
        return variants.withColumn("predicted_category", F.col("known_category"))

    categories = string_array(list(class_sizes))
    tokens = tokens.withColumn(
        "own", F.array_position(categories, F.col("known_category")) - 1
    )
    count_exprs = ", ".join(
        f"count_if(own = {index})" for index in range(len(class_sizes))
    )
    token_counts = tokens.groupBy("token").agg(
        F.expr(f"array({count_exprs}) AS counts")
    )

    own_count = "int(own <=> candidate)"
    class_size = (
        f"(array({', '.join(map(str, class_sizes.values()))})[candidate] - {own_count})"
    )
    likelihood = (
        f"(count - {own_count} + {SMOOTHING}D) / ({class_size} + 2 * {SMOOTHING}D)"
    )
    # Integer sums are order-independent, so near ties cannot flip between runs.
    score = f"bigint(1e9 * ln({class_size})) + sum(bigint(1e9 * ln({likelihood})))"
    # A category with no other variants scores null, so a sole labelled variant has no prediction.
    top_candidate = F.expr(
        "max(struct(score, candidate)) FILTER (WHERE score IS NOT NULL)"
    )
    prediction = F.get(categories, top_candidate["candidate"])
    return (
        lookup_join(tokens, token_counts, ["token"], "inner")
        .selectExpr(*variant_cols, "own", "posexplode(counts) AS (candidate, count)")
        .groupBy(*variant_cols, "own", "candidate")
        .agg(F.expr(score).alias("score"))
        .groupBy(*variant_cols)
        .agg(prediction.alias("predicted_category"))
    )


def missing_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a tracked category for every sold variant, to shrink the report's Other bucket.

    Returns one row per variant. Variants with a known category are predicted with their label held
    out, so their accuracy indicates how reliable the other predictions are.
    """
    inputs = Inputs(spark, data_dir)
    variant_sales = (
        inputs.sales()
        .filter("variant_id IS NOT NULL")
        .groupBy("variant_id")
        .agg(total("purchases"), F.avg("total_price").alias("mean_price"))
    )
    variants = inputs.with_category(variant_sales, fallback=None).selectExpr(
        "variant_id", "purchases", "category AS known_category", "mean_price"
    )
    tokens = variant_tokens(materialize(variants, "variants"), inputs.products)
    return predict_categories(materialize(tokens, "variant-tokens"))

"""Analyses of platforms, categories and variants beyond the report's own breakdowns."""

from pyspark.sql import DataFrame, SparkSession

from buyerflow.operators import assortment
from buyerflow.operators.breakdowns import aggregate_sales, monthly_sums
from buyerflow.operators.cube import build_segment_cube
from buyerflow.plans.inputs import Inputs
from buyerflow.settings import DEFAULT_WINDOW, ReportWindow, shift_month


def segment_platform_category_cube(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Build a cube of monthly revenue, purchases and buyers by segment, platform and category.

    One row per month and group with sales. A null dimension marks a subtotal over all its values.
    Buyer counts are exact at every level.
    """
    inputs = Inputs(spark, data_dir)
    sales = inputs.with_category(inputs.with_platform(inputs.sales(window.end)))
    return build_segment_cube(sales, inputs.registrations, window)


def platform_retention(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count each platform's previous-month buyers who were retained, switched or churned.

    One row per month and platform that had buyers in the previous month. A customer who used
    several platforms is counted under each.
    """
    inputs = Inputs(spark, data_dir)
    sales = inputs.with_platform(inputs.sales_in(window, lookback_months=1))
    return assortment.platform_transitions(
        sales, inputs.platforms.labels_with_other, window
    )


def platform_overlap(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count monthly buyers by the exact set of platforms they used.

    Each buyer is counted in exactly one row per month. The overlap explains why per-platform buyer
    shares sum to more than 100%.
    """
    inputs = Inputs(spark, data_dir)
    sales = inputs.with_platform(inputs.sales_in(window))
    return assortment.platform_combinations(sales, inputs.platforms.labels_with_other)


def category_affinity(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute buyer overlap and lift between categories, for cross-selling.

    One row per ordered pair of categories with common buyers, over the whole window. A `lift`
    above 1 means more overlap than expected by chance.
    """
    inputs = Inputs(spark, data_dir)
    sales = inputs.with_category(inputs.sales_in(window))
    return assortment.category_pairs(sales, inputs.categories.labels_with_other)


def acquisition_quality(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute 90-day customer outcomes by first-purchase platform and category.

    Excludes customers acquired in the window's last three months, whose 90 days are incomplete.
    """
    if len(window.months) <= 3:
        raise ValueError("acquisition quality needs a window of more than three months")
    inputs = Inputs(spark, data_dir)
    sales = inputs.with_category(inputs.with_platform(inputs.sales()))
    acquisition_window = ReportWindow(window.start, shift_month(window.end, -3))
    return assortment.acquisition_outcomes(sales, acquisition_window)


def top_variants(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = DEFAULT_WINDOW,
    top_n: int = 10,
) -> DataFrame:
    """Return the `top_n` variants by revenue for each category and month.

    Ties are broken by lowest id. Variants missing from the catalogue are ranked under Other.
    """
    inputs = Inputs(spark, data_dir)
    sales = inputs.sales_in(window).filter("variant_id IS NOT NULL")
    return assortment.best_sellers(
        inputs.with_category(aggregate_sales(sales, "variant_id")), top_n
    )


def category_price_volume(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Decompose each category's revenue growth into volume, price and assortment effects.

    One row per month and category with current or previous-month sales: opening + volume + price +
    added - dropped = closing. Purchases without a variant count as one variant under Other.
    """
    inputs = Inputs(spark, data_dir)
    variant_months = monthly_sums(
        inputs.sales_in(window, lookback_months=1), "variant_id"
    )
    return assortment.price_volume_effects(inputs.with_category(variant_months), window)


def category_year_over_year(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compare monthly category revenue year over year, to separate growth from seasonality.

    One row per month and category, with or without sales, including year-to-date and trailing
    twelve-month totals.
    """
    inputs = Inputs(spark, data_dir)
    sales = inputs.with_category(inputs.sales_in(window, lookback_months=12))
    return assortment.year_over_year(sales, inputs.categories.labels_with_other, window)

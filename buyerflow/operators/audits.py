"""Input data quality checks, and reconciliations of what the report excludes or double-counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerflow.functions.aggregates import count_where, total, sum_columns
from buyerflow.functions.columns import MONEY
from buyerflow.functions.frames import union_by_name
from buyerflow.functions.segments import POPULATIONS, in_segments
from buyerflow.operators.grids import (
    expand_grid_by_labels,
    group_by_month,
    group_on_grid,
    build_single_row_grid,
)
from buyerflow.operators.labels import add_category_label, add_platform_label, add_label
from buyerflow.operators.measures import REVENUE_MEASURES
from buyerflow.operators.purchases import to_sales
from buyerflow.settings import SUCCESS, LabelMap, ReportWindow
from buyerflow.sources.schemas import TRANSACTION_COLUMNS

_EMPTY_CUSTOMER = "trim(customer_id) = ''"

# Rule name -> row-level SQL predicate that matches violations.
TRANSACTION_RULES = {
    "empty_customer": _EMPTY_CUSTOMER,
    "null_status": "status IS NULL",
    "success_lookalike": rf"status <> '{SUCCESS}' AND status RLIKE r'(?i)\A *{SUCCESS} *\z'",
    "null_price": "total_price IS NULL",
    "negative_money": "least(total_price, fees, donation_amount) < 0",
}
REGISTRATION_RULES = {
    "empty_customer": _EMPTY_CUSTOMER,
    "placeholder_date": "system_created_at < '1970-01-02'",
}
PRODUCT_RULES = {"null_category": "transformed_category IS NULL"}


def validate_inputs(
    txns: DataFrame, registrations: DataFrame, products: DataFrame
) -> DataFrame:
    """Count, per table and rule, the rows that would silently distort the report."""
    duplicate_counts = txns.selectExpr(
        "count(*) AS rows", "count(*) - count(DISTINCT txn_id) AS repeats"
    )
    customer_counts = _key_counts(
        txns, {}, registrations, REGISTRATION_RULES, "customer_id"
    )
    # variant_id has low cardinality, so checking the transaction rules in this pass is cheap.
    variant_counts = _key_counts(
        txns, TRANSACTION_RULES, products, PRODUCT_RULES, "variant_id"
    )
    return union_by_name(
        _unpivot_rule_counts(
            duplicate_counts, [("txns", "repeated_key", "rows", "repeats")]
        ),
        _unpivot_rule_counts(
            customer_counts,
            [("txns", "unregistered_customer", "txn_rows", "orphans")]
            + [
                ("registrations", r, "rows", r)
                for r in (*REGISTRATION_RULES, "repeated_key")
            ],
        ),
        _unpivot_rule_counts(
            variant_counts,
            [("txns", "unlisted_variant", "txn_rows", "orphans")]
            + [("txns", rule, "txn_rows", rule) for rule in TRANSACTION_RULES]
            + [
                ("products", rule, "rows", rule)
                for rule in (*PRODUCT_RULES, "repeated_key")
            ],
        ),
    )


def _key_counts(
    txns: DataFrame,
    txn_rules: dict[str, str],
    dim_df: DataFrame,
    dim_rules: dict[str, str],
    key: str,
) -> DataFrame:
    """Count rule violations, duplicate keys in `dim_df` and orphan transactions, in a single row.

    Both inputs are aggregated by key. An anti join is avoided because Spark would push it below
    the aggregation, onto the skewed rows.
    """

    def flag_violations(
        df: DataFrame, count_col: str, rules: dict[str, str]
    ) -> DataFrame:
        flags = (f"int({condition}) AS {rule}" for rule, condition in rules.items())
        return df.selectExpr(key, f"1 AS {count_col}", *flags)

    count_cols = ("rows", "txn_rows", *dim_rules, *txn_rules)
    return (
        union_by_name(
            flag_violations(dim_df, "rows", dim_rules),
            flag_violations(txns, "txn_rows", txn_rules),
        )
        .groupBy(key)
        .agg(*sum_columns(*count_cols))
        .agg(
            *sum_columns(*count_cols),
            total("rows - 1", "rows > 0", "repeated_key"),
            total("txn_rows", f"rows = 0 AND {key} IS NOT NULL", "orphans"),
        )
    )


def _unpivot_rule_counts(
    counts: DataFrame, rules: list[tuple[str, str, str, str]]
) -> DataFrame:
    """Unpivot `counts` to one row per table and rule, with its checked and failed row counts."""
    stack_args = ", ".join("'{}', '{}', {}, {}".format(*rule) for rule in rules)
    columns = "source_table, rule, checked_rows, bad_rows"
    return counts.selectExpr(f"stack({len(rules)}, {stack_args}) AS ({columns})")


def control_totals(
    txns: DataFrame, registrations: DataFrame, products: DataFrame
) -> DataFrame:
    """Count rows and distinct keys and sum prices per table and month, to reconcile a copy."""

    def summarize_table(
        table: str, df: DataFrame, time_sql: str, key: str, price_sql: str
    ) -> DataFrame:
        return df.groupBy(
            F.lit(table).alias("source_table"),
            F.expr(f"trunc({time_sql}, 'month') AS data_month"),
        ).agg(
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
            F.expr(f"sum(CAST({price_sql} AS {MONEY})) AS price_total"),
        )

    summaries = [
        summarize_table("txns", txns, "created_at", "customer_id", "total_price"),
        summarize_table(
            "registrations", registrations, "system_created_at", "customer_id", "NULL"
        ),
        summarize_table("products", products, "NULL", "variant_id", "NULL"),
    ]
    return union_by_name(*summaries)


def unmapped_values(df: DataFrame, raw_col: str, mapping: LabelMap) -> DataFrame:
    """Return the distinct non-null values of `raw_col` that are missing from `mapping`."""
    values = df.select(raw_col).dropna().distinct()
    return (
        add_label(values, "label", raw_col, mapping, None)
        .filter("label IS NULL")
        .select(raw_col)
    )


def unlabelled_sales(
    sales: DataFrame, platforms: LabelMap, categories: LabelMap
) -> DataFrame:
    """Aggregate sales by `dimension` and unmapped `raw_value`, including nulls.

    `sales` must have a `category_raw` column.
    """
    labelled = add_category_label(
        add_platform_label(sales, platforms, None), categories, None
    )
    unpivoted = labelled.selectExpr(
        "report_month",
        "purchases",
        "revenue",
        """stack(2, 'platform', marketplace_name, platform, 'category', category_raw, category)
            AS (dimension, raw_value, label)""",
    )
    return raw_value_totals(unpivoted.filter("label IS NULL"))


def raw_value_totals(sales: DataFrame) -> DataFrame:
    """Return the totals and the first and last month for each `dimension` and `raw_value`."""
    return sales.groupBy("dimension", "raw_value").agg(
        *sum_columns("purchases", "revenue"),
        F.min("report_month").alias("first_month"),
        F.max("report_month").alias("last_month"),
    )


def missing_categories(sales: DataFrame) -> DataFrame:
    """Summarize uncategorized sales by month and cause. Expects `join_product_category` output."""
    return (
        sales.filter("category_raw IS NULL")
        .groupBy("report_month")
        .agg(
            total("purchases", "variant_id IS NULL", "null_variant"),
            total(
                "purchases",
                "variant_id IS NOT NULL AND listings IS NULL",
                "unlisted_variant",
            ),
            total("purchases", "listings IS NOT NULL", "null_category"),
            total("revenue"),
        )
        .withColumn("months_affected", F.count("*").over(Window.partitionBy()))
    )


def series_coverage(monthly_counts: DataFrame, window: ReportWindow) -> DataFrame:
    """Summarize month coverage and totals for the purchase, signup and first-time buyer series.

    The input must have `purchases`, `signups` and `first_buyers` by `report_month` for all history.
    It may contain any number of rows per month.
    """
    in_window = f"report_month >= '{window.start}' AND report_month < '{window.end}'"
    series = {
        "window_purchases": f"if({in_window}, purchases, 0)",
        "window_signups": f"if({in_window}, signups, 0)",
        "all_signups": "signups",
        "all_first_buyers": "first_buyers",
    }
    values = [F.expr(f"{value} AS {name}") for name, value in series.items()]
    counts = monthly_counts.unpivot("report_month", values, "series", "events").filter(
        "events > 0"
    )
    grid = expand_grid_by_labels(
        build_single_row_grid(monthly_counts.sparkSession), "series", list(series)
    )
    return group_on_grid(counts, grid).agg(
        F.count_distinct("report_month").alias("months_present"),
        F.min("report_month").alias("first_month"),
        F.max("report_month").alias("last_month"),
        total("events", name="total"),
    )


def unknown_buyers(segmented: DataFrame) -> DataFrame:
    """Aggregate, by month and cause, buyers counted in the totals but in no reported segment."""
    cause = F.expr(
        "if(signup_month IS NULL, 'no_signup', 'signup_after_purchase') AS cause"
    )
    return (
        segmented.filter(in_segments("unknown"))
        .groupBy("report_month", cause)
        .agg(F.count("*").alias("buyers"), *sum_columns("purchases", "revenue"))
    )


def revenue_overlap(segment_totals: DataFrame, window: ReportWindow) -> DataFrame:
    """Return new and existing revenue, and the components that reconcile them with gross sales."""
    measure_filters = {
        "gross_sales": None,
        "rev_new_all": REVENUE_MEASURES["rev_new_all"],
        "rev_existing_all": POPULATIONS["existing_all"],
        "rev_counted_twice": f"{REVENUE_MEASURES['rev_new_all']} AND {POPULATIONS['existing_all']}",
        "rev_new_segments": POPULATIONS["new_all"],
        "rev_unknown": in_segments("unknown"),
    }
    return group_by_month(segment_totals, window).agg(
        *(
            total("revenue", condition, name)
            for name, condition in measure_filters.items()
        )
    )


def duplicate_transaction_totals(txns: DataFrame) -> DataFrame:
    """Measure how much duplicate purchase rows inflate each month's totals."""
    deduplicated = txns.groupBy(*TRANSACTION_COLUMNS).agg(F.count("*").alias("copies"))
    return (
        to_sales(deduplicated)
        .groupBy("report_month")
        .agg(
            total("copies", name="txn_total"),
            total("copies * revenue", name="gross_sales"),
            count_where("copies > 1", "repeated_txns"),
            total("copies - 1", name="surplus_rows"),
            total("(copies - 1) * revenue", "copies > 1", "surplus_revenue"),
        )
    )

"""Identity resolution: group accounts that share a phone or a device into persons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerflow.functions.columns import is_non_empty
from buyerflow.operators.components import connected_components
from buyerflow.operators.joins import lookup_join
from buyerflow.operators.lifecycle import first_purchase_month
from buyerflow.sources.scratch import materialize


def build_account_edges(registrations: DataFrame) -> DataFrame:
    """Build edges from each account (`node`) to the lowest ID (`target`) sharing its phone or device.

    An identifier shared by n accounts yields n - 1 edges, without self-loops, rather than all pairs.
    """
    identifiers = registrations.unpivot(
        "customer_id", ["phone_hash", "device_id"], "kind", "token"
    )
    identifiers = identifiers.filter(is_non_empty("token"))
    shared = (
        identifiers.groupBy("kind", "token")
        .agg(
            F.min("customer_id").alias("target"), F.max("customer_id").alias("largest")
        )
        .filter("target < largest")
        .drop("largest")
    )
    edges = lookup_join(identifiers, shared, ["kind", "token"], "inner").filter(
        "customer_id > target"
    )
    return edges.selectExpr("customer_id AS node", "target").distinct()


def add_person_id(df: DataFrame, registrations: DataFrame) -> DataFrame:
    """Add `person_id`: the lowest account ID linked to `customer_id`, defaulting to that ID itself.

    `df` must already be aggregated to a few rows per account.
    """
    person_ids = connected_components(build_account_edges(registrations)).toDF(
        "customer_id", "person_id"
    )
    joined = df.join(person_ids, "customer_id", "left")
    return joined.withColumn("person_id", F.coalesce("person_id", "customer_id"))


def link_accounts(registrations: DataFrame, sales: DataFrame) -> DataFrame:
    """Return one row per registered account, with its person and the first purchase month of each."""
    registered = registrations.select("customer_id").distinct()
    accounts = registered.join(first_purchase_month(sales), "customer_id", "left")
    accounts = materialize(add_person_id(accounts, registrations), "accounts")
    persons = accounts.groupBy("person_id").agg(
        F.count("*").alias("accounts"),
        F.min("first_purchase_month").alias("person_first_purchase_month"),
    )
    return lookup_join(accounts, persons, ["person_id"]).select(
        "customer_id",
        "person_id",
        "accounts",
        "first_purchase_month",
        "person_first_purchase_month",
    )

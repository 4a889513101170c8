"""Households: customers connected through shared accounts, directly or through chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.components import connected_components
from ledgerloom.sources.feeds import load


def household_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: household id (smallest customer id of the household) and household size.

    Customers and accounts are nodes and every link with both ids is an edge,
    whatever its delivery date.  Node names carry a kind prefix so customer and
    account ids never collide.
    """
    links = load(spark, data_dir, "cust_acct").filter(F.col("cust_id").isNotNull() & F.col("acct_id").isNotNull())
    edges = links.select(F.concat(F.lit("c:"), "cust_id").alias("u"),
                         F.concat(F.lit("a:"), "acct_id").alias("v"))
    comp = connected_components(edges)
    customers = comp.filter(F.col("node").startswith("c:")) \
        .select(F.expr("substring(node, 3)").alias("cust_id"), "component")
    households = customers.groupBy("component").agg(
        F.min("cust_id").alias("household_id"), F.count(F.lit(1)).alias("household_size"))
    return customers.join(households, "component").select("cust_id", "household_id", "household_size")

"""Customers behind several user accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.functions.components import connected_components
from lakecart.operators.clean import strip_spaces


def customer_identities(landed_users: DataFrame) -> DataFrame:
    """One row per account with the customer it belongs to and the number of that customer's accounts.

    Accounts that ever had the same email belong together, over any chain of shared emails. ``customer_id`` is the smallest
    account id of the customer. Each account is linked only to the smallest account of each of its emails, so an
    email that many accounts share gives one link for each of them, not one for each pair.
    """
    users = landed_users.where(F.col("user_id").isNotNull())
    email = F.lower(strip_spaces(F.col("email")))
    held = users.select("user_id", email.alias("email")).where("email != ''").distinct()
    smallest = held.groupBy("email").agg(F.min("user_id").alias("b"))
    links = held.join(smallest, "email").select(F.col("user_id").alias("a"), "b")
    customers = connected_components(links).select(F.col("node").alias("user_id"), F.col("component").alias("customer_id"))
    named = (users.select("user_id").distinct().join(customers, "user_id", "left")
             .select("user_id", F.coalesce("customer_id", "user_id").alias("customer_id")))
    return (named.join(named.groupBy("customer_id").agg(F.count(F.lit(1)).alias("accounts")), "customer_id")
            .select("user_id", "customer_id", "accounts"))

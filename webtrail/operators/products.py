"""Product reports for campaigns: abandoned carts, and products viewed together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtrail.functions.timeutil import utc_timestamp


def abandoned_carts(staged: DataFrame, owners: DataFrame) -> DataFrame:
    """Per customer, the products put in the cart and not followed by any purchase.

    Events belong to the owner of their device. A purchase of anything, on any
    of the customer's devices, at the time of the addition or later empties the cart.
    """
    owned = owners.select("fpc_id", F.col("owner_customer_id").alias("customer_id"))
    added = staged.where(F.col("event_name") == "add_to_cart").select(
        "fpc_id", "event_timestamp", F.explode("items.item_id").alias("item_id")
    )
    bought = staged.where(F.col("event_name") == "purchase").select("fpc_id", "event_timestamp")
    last_purchase = (
        bought.join(owned, "fpc_id").groupBy("customer_id").agg(F.max("event_timestamp").alias("_bought"))
    )
    return (
        added.where(F.col("item_id").isNotNull())
        .join(owned, "fpc_id")
        .join(last_purchase, "customer_id", "left")
        .where(F.col("_bought").isNull() | (F.col("event_timestamp") > F.col("_bought")))
        .groupBy("customer_id", "item_id")
        .agg(utc_timestamp(F.max("event_timestamp")).alias("last_added_at"), F.count(F.lit(1)).alias("additions"))
    )


def session_views(staged: DataFrame) -> DataFrame:
    """Each product once per session that views it."""
    return (
        staged.where((F.col("event_name") == "view_item") & F.col("session_id").isNotNull())
        .select("session_id", F.explode("items.item_id").alias("item_id"))
        .where(F.col("item_id").isNotNull())
        .distinct()
    )


def products_viewed_together(views: DataFrame, sessions: int) -> DataFrame:
    """Pairs of products viewed in the same session, and how much more often than by chance.

    `views` has one row per session and product, `sessions` is their number of
    sessions. A session gives a pair for every two products it views, so the join
    grows with the square of the products in a session, never with its events.
    """
    totals = views.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    side = lambda name: views.select("session_id", F.col("item_id").alias(f"item_{name}"))
    total = lambda name: totals.select(F.col("item_id").alias(f"item_{name}"), F.col("n").alias(f"sessions_{name}"))
    pairs = (
        side("a").join(side("b"), "session_id").where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("sessions_both"))
    )
    by_chance = F.col("sessions_a").cast("double") * F.col("sessions_b")
    return pairs.join(total("a"), "item_a").join(total("b"), "item_b").select(
        "item_a", "item_b", "sessions_both", "sessions_a", "sessions_b",
        (F.col("sessions_both").cast("double") * sessions / by_chance).alias("lift"),
    )

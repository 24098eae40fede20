"""Identity graph: customers, their devices, ad click ids and transactions.

A session's customer is its most recent login. The graph is one hop
(customer → devices, click ids, transactions); `identity_components` resolves
identities transitively as a separate job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtrail.sources.tables import RunScratch
from webtrail.functions.idlists import (
    ID_LIMIT,
    collect_id_list,
    latest_id_rows,
    list_entries,
)

MAX_CUSTOMERS_PER_DEVICE = 3


def known_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions with a login; the newest login of the session is its customer."""
    customer = F.get(F.col("customer_id"), 0)["id"]
    return sessions.withColumn("_customer", customer).where(F.col("_customer").isNotNull())


def identity_graph(sessions: DataFrame, limit: int = ID_LIMIT) -> DataFrame:
    """Per known customer: latest session start and id lists of devices, click ids, transactions.

    Devices are timed by session start (a NULL device id is kept as one
    entry); click ids and transactions keep their event times, merged across
    the customer's sessions.
    """
    known = known_sessions(sessions).select(
        F.col("_customer").alias("customer_id"),
        "fpc_id",
        "session_start_at",
        "gclid",
        "transaction_id",
    )
    keys = ["customer_id"]
    devices = known.select(
        "customer_id",
        F.lit("fpc_id").alias("_kind"),
        F.col("fpc_id").alias("_id"),
        F.col("session_start_at").alias("_ts"),
    )
    clicks = list_entries(known, keys, "gclid", "gclid")
    orders = list_entries(known, keys, "transaction_id", "transaction_id")
    lists = latest_id_rows(devices.unionByName(clicks).unionByName(orders), keys, limit=limit)
    main = known.select("customer_id", F.col("session_start_at").alias("_start"))
    return (
        main.unionByName(lists, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.max("_start").alias("last_session_at"),
            collect_id_list("fpc_id"),
            collect_id_list("gclid"),
            collect_id_list("transaction_id"),
        )
    )


def identity_edges(identity: DataFrame) -> DataFrame:
    """One (customer, device, last seen) edge per entry of each device list."""
    return identity.select("customer_id", F.inline("fpc_id")).select(
        "customer_id",
        F.col("id").alias("fpc_id"),
        F.col("timestamp").alias("last_seen_at"),
    )


def device_owner(edges: DataFrame, max_customers: int = MAX_CUSTOMERS_PER_DEVICE) -> DataFrame:
    """Per device, its most recent customer; devices seen with too many customers have none."""
    latest = F.max(F.struct(F.col("last_seen_at"), F.col("customer_id")))
    return (
        edges.where(F.col("fpc_id").isNotNull())
        .groupBy("fpc_id")
        .agg(F.count(F.lit(1)).alias("customers"), latest["customer_id"].alias("owner_customer_id"))
        .where(F.col("customers") <= max_customers)
    )


def stitch_sessions(sessions: DataFrame, owners: DataFrame) -> DataFrame:
    """Credit every session on an owned device to the device's owner.

    The owner replaces the session's own login; sessions on unowned devices
    drop out. Owners grow with devices, so no broadcast is forced: adaptive
    execution broadcasts them only when their measured size is small and
    splits a skewed device partition otherwise.
    """
    owned = owners.select("fpc_id", F.col("owner_customer_id").alias("customer_id"))
    columns = ["customer_id"] + [c for c in sessions.columns if c != "customer_id"]
    return sessions.drop("customer_id").join(owned, "fpc_id", "inner").select(*columns)


def cross_device_customers(edges: DataFrame) -> DataFrame:
    """Customers seen on several devices, and how many of those devices others share."""
    known = edges.where(F.col("fpc_id").isNotNull())
    per_device = known.groupBy("fpc_id").agg(F.count(F.lit(1)).alias("_device_customers"))
    return (
        known.join(per_device, "fpc_id")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("devices"),
            F.count_if(F.col("_device_customers") > 1).alias("shared_devices"),
        )
        .where(F.col("devices") >= 2)
    )


def customer_lookup_by_device(identity: DataFrame, owners: DataFrame) -> DataFrame:
    """Resolve a device cookie or ad click id to its customer.

    A device resolves to its owner (NULL when it has none); a click id to the
    customer whose entry is the latest (ties by larger customer id).
    `customers` is how many customers' lists hold the id.
    """
    devices = (
        list_entries(identity, ["customer_id"], "fpc_id", "device")
        .where(F.col("_id").isNotNull())
        .groupBy(F.col("_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .join(owners.select(F.col("fpc_id").alias("id"), "owner_customer_id"), "id", "left")
        .select(
            F.lit("device").alias("id_kind"),
            "id",
            F.col("owner_customer_id").alias("customer_id"),
            "customers",
        )
    )
    clicks = (
        list_entries(identity, ["customer_id"], "gclid", "gclid")
        .where(F.col("_id").isNotNull())
        .groupBy(F.col("_id").alias("id"))
        .agg(
            F.max(F.struct(F.col("_ts"), F.col("customer_id")))["customer_id"].alias("customer_id"),
            F.count(F.lit(1)).alias("customers"),
        )
        .select(F.lit("gclid").alias("id_kind"), "id", "customer_id", "customers")
    )
    return devices.unionByName(clicks)


def ad_click_conversions(identity: DataFrame) -> DataFrame:
    """Each customer's ad clicks paired with the transactions at or after the click.

    Both lists are capped per customer, so a customer yields a bounded number
    of pairs; the pairing is an equi-join on the customer with a time condition.
    """
    clicks = list_entries(identity, ["customer_id"], "gclid", "gclid").select(
        "customer_id", F.col("_id").alias("gclid"), F.col("_ts").alias("click_at")
    )
    orders = list_entries(identity, ["customer_id"], "transaction_id", "transaction_id").select(
        "customer_id",
        F.col("_id").alias("transaction_id"),
        F.col("_ts").alias("transaction_at"),
    )
    micros = F.unix_micros("transaction_at") - F.unix_micros("click_at")
    return (
        clicks.join(orders, "customer_id")
        .where(F.col("transaction_at") >= F.col("click_at"))
        .select(
            "customer_id",
            "gclid",
            "transaction_id",
            "click_at",
            "transaction_at",
            (micros / F.lit(3_600_000_000)).alias("hours_between"),
        )
    )


def device_login_history(staged: DataFrame, limit: int = ID_LIMIT) -> DataFrame:
    """Per device: the logins used on it (capped id list) and how many there were (uncapped)."""
    logins = staged.where(F.col("fpc_id").isNotNull() & F.col("user_id").isNotNull()).select(
        "fpc_id",
        F.lit("logins").alias("_kind"),
        F.col("user_id").alias("_id"),
        F.timestamp_micros("event_timestamp").alias("_ts"),
    )
    distinct_logins = logins.groupBy("fpc_id", "_id").agg(F.lit(1).alias("_distinct"))
    top = latest_id_rows(logins, ["fpc_id"], limit=limit)
    return (
        top.unionByName(distinct_logins, allowMissingColumns=True)
        .groupBy("fpc_id")
        .agg(
            collect_id_list("logins"),
            F.count(F.col("_distinct")).alias("distinct_logins"),
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every neighbour larger than a node to the node's smallest neighbour-or-self."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.join(smallest, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    down = edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).distinct()
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return (
        linked.unionByName(smallest.select("u", F.col("m").alias("v")))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def connected_components(
    edges: DataFrame,
    scratch: RunScratch,
    max_rounds: int = 100,
) -> DataFrame:
    """Label every vertex of an undirected graph with the smallest vertex of its component.

    Alternates the large-star and small-star steps (Kiveris et al., 2014)
    until the edge set stops changing; each round is written to the run's
    scratch folder to cut lineage, and the round before it is then deleted.
    Returns (vertex, component), read from the last round.
    """
    current = scratch.materialize(
        edges.select(
            F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
        ).where(F.col("u") != F.col("v")).distinct(),
        "components-edges",
    )
    signature = None
    for _ in range(max_rounds):
        previous = current
        current = scratch.materialize(_small_star(_large_star(current)), "components-edges")
        scratch.discard(previous)
        row = current.agg(
            F.count(F.lit(1)).alias("n"),
            F.bit_xor(F.xxhash64("u", "v")).alias("h"),
        ).first()
        new_signature = (row["n"], row["h"])
        if new_signature == signature:
            break
        signature = new_signature
    else:
        raise RuntimeError("connected components did not converge")
    stars = current.select("u", "v").unionByName(current.select(F.col("v").alias("u"), F.col("v")))
    labels = stars.groupBy(F.col("u").alias("vertex")).agg(
        F.least(F.min("v"), F.col("u")).alias("component")
    )
    return labels


def identity_components(staged: DataFrame, scratch: RunScratch) -> DataFrame:
    """Devices and login ids joined by shared events, resolved over any number of hops.

    Vertex names are `device:<fpc_id>` and `customer:<user_id>`; the component
    id is the smallest vertex name of the component.
    """
    pairs = (
        staged.where(F.col("fpc_id").isNotNull() & F.col("user_id").isNotNull())
        .select(
            F.concat(F.lit("device:"), F.col("fpc_id")).alias("u"),
            F.concat(F.lit("customer:"), F.col("user_id")).alias("v"),
        )
        .distinct()
    )
    vertices = pairs.select(F.col("u").alias("vertex")).unionByName(
        pairs.select(F.col("v").alias("vertex"))
    ).distinct()
    labels = connected_components(pairs, scratch)
    # Vertices whose only edges are to themselves cannot occur (kinds differ),
    # so every vertex of a pair appears in the component labels.
    labelled = vertices.join(labels, "vertex", "left").withColumn(
        "component", F.coalesce(F.col("component"), F.col("vertex"))
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select(
        F.expr("substring(vertex, 1, instr(vertex, ':') - 1)").alias("vertex_kind"),
        F.expr("substring(vertex, instr(vertex, ':') + 1)").alias("vertex_id"),
        F.col("component").alias("component_id"),
        "component_size",
    )

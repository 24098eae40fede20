"""Chance that a customer buys soon, learned from an earlier profile and what followed it.

Customers are counted by bands of a few profile values, and a logistic model is fitted
to those counts. The counts are whole numbers and the cells are few, so a model takes
one aggregation and comes out the same on every run.
"""

from __future__ import annotations

from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lower ends of the bands of each profile value; a NULL value is a band of its own.
BANDS = {
    "days_since_last_session": [0, 2, 4, 8, 15],
    "days_since_last_transaction": [0, 4, 8, 15],
    "sessions": [0, 2, 4, 8, 16],
    "sessions_engaged": [0, 1, 3, 8],
}
#: Penalty on squared weights, in customers.
PENALTY = 2.0


def buyers(staged: DataFrame, owners: DataFrame) -> DataFrame:
    """Customers with a purchase event on a device they own."""
    purchases = staged.where(F.col("event_name") == "purchase").select(F.col("user_pseudo_id").alias("fpc_id")).distinct()
    return purchases.join(owners, "fpc_id").select(F.col("owner_customer_id").alias("customer_id")).distinct()


def _band(name: str) -> Column:
    """Number of the band that a value lies in; 0 for NULL."""
    return sum((F.when(F.col(name) >= low, 1).otherwise(0) for low in BANDS[name]), F.lit(0))


def _features(bands: np.ndarray) -> np.ndarray:
    """A constant, and one column per band of every value."""
    sizes = [len(lows) + 1 for lows in BANDS.values()]
    columns = [np.eye(size)[bands[:, n]] for n, size in enumerate(sizes)]
    return np.concatenate([np.ones((len(bands), 1)), *columns], axis=1)


def _fit(x: np.ndarray, buying: np.ndarray, customers: np.ndarray) -> np.ndarray:
    """Weights of a penalised logistic model of counts (Newton's method)."""
    penalty = np.full(x.shape[1], PENALTY)
    penalty[0] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        share = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (customers * share - buying) + penalty * weights
        bend = x.T @ (x * (customers * share * (1 - share))[:, None]) + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-10:
            break
    return weights


def score_customers(profile: DataFrame, earlier: DataFrame, bought: DataFrame) -> DataFrame:
    """`score` (0 to 1) per customer of `profile`: the chance of buying in the time after it.

    Learns from the profile of an `earlier` day and the customers who `bought` in the same
    time after that. If nobody or everybody there bought, every score is that share; without
    any earlier customer it is 0.
    """
    bands = [_band(name).alias(name) for name in BANDS]
    # One row per combination of bands.
    cells = (
        earlier.select("customer_id", *bands)
        .join(bought.withColumn("_bought", F.lit(1)), "customer_id", "left")
        .groupBy(*BANDS)
        .agg(F.count("_bought").alias("_buying"), F.count(F.lit(1)).alias("_customers"))
        .orderBy(*BANDS)
        .collect()
    )
    counts = np.array(cells, dtype=np.int64).reshape(-1, len(BANDS) + 2)
    buying, customers = counts[:, -2], counts[:, -1]
    if not 0 < buying.sum() < customers.sum():
        return profile.select("customer_id", F.lit(float(buying.sum() > 0)).alias("score"))
    weights = _fit(_features(counts[:, :-2]), buying, customers).tolist()
    starts = accumulate((len(lows) + 1 for lows in BANDS.values()), initial=1)
    odds = F.lit(weights[0])
    for name, (start, end) in zip(BANDS, pairwise(starts), strict=True):
        odds += F.get(F.array(*map(F.lit, weights[start:end])), _band(name))
    return profile.select("customer_id", (1 / (1 + F.exp(-odds))).alias("score"))

"""How much each expert's price distribution should count, learnt from training rows.

Four experts look at a listing-month from one side each (location, size, quality, season) and
know how prices in $10 buckets are distributed among training rows in the same context. Their mixture
is a distribution too. The learnt gate gives each expert one weight for all rows: the weights
under which the observed prices of training rows are most likely. Rows of the same listing never vouch for
each other: an expert's answer for a row leaves that listing's own training rows out.

The likelihood is concave in the weights. It is raised by Newton steps that stay within the
weights allowed; each step is one aggregation over the rows, whatever their number.
For comparison, the other gate takes each row's weights from the additive model's contributions.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.session import new_folder
from rentscope.sources.tables import read_table

ADDITIVE = "additive_axes"
BUCKET = 10
FLOOR = 1e-9
# Columns that make up each expert's context, and the contribution that weighs it in the comparison.
EXPERTS = {
    "location": (["neighbourhood_cleansed"], "p_location"),
    "size": (["room_type", "accommodates"], "p_size_capacity"),
    "quality": (["host_is_superhost", "rating"], "p_quality"),
    "season": (["month"], "p_seasonality"),
}


def _per_expert(column: str) -> list[str]:
    return [f"{column}_{expert}" for expert in EXPERTS]


def expert_probabilities(scores: DataFrame) -> DataFrame:
    """Per observed row: split, each expert's probability of its price bucket, and its contributions' weights."""
    rows = scores.where((F.col("model_name") == ADDITIVE) & (F.col("price") > 0)) \
        .withColumns({"rating": F.floor("review_scores_rating"), "bucket": F.floor(F.col("price") / BUCKET)})
    shares = [F.abs(F.coalesce(F.col(p), F.lit(0.0))) for _, p in EXPERTS.values()]
    total = sum(shares[1:], shares[0])
    for name, (context, _) in EXPERTS.items():
        rows = rows.withColumn(f"in_{name}", F.to_json(F.struct(*context), {"ignoreNullFields": "false"}))
    rows = rows.select("listing_id", "split", "bucket", *_per_expert("in"), *[
        F.when(total > 0, share / total).otherwise(1 / len(EXPERTS)).alias(gate) for share, gate in zip(shares, _per_expert("gate"))])

    observed = rows.where(F.col("split") == "train")
    for name in EXPERTS:
        # rows in the same context and bucket, then all in the context; of each, those of the same listing
        own = observed.groupBy("listing_id", f"in_{name}", "bucket").agg(F.count("*").alias("own"))
        alike = own.groupBy(f"in_{name}", "bucket").agg(F.sum("own").alias("alike"))
        own_all = own.groupBy("listing_id", f"in_{name}").agg(F.sum("own").alias("own_all"))
        all_rows = alike.groupBy(f"in_{name}").agg(F.sum("alike").alias("all"))
        rows = rows.join(alike, [f"in_{name}", "bucket"], "left").join(all_rows, f"in_{name}", "left") \
            .join(own, ["listing_id", f"in_{name}", "bucket"], "left").join(own_all, ["listing_id", f"in_{name}"], "left")
        others, of = (F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0)) for a, b in (("alike", "own"), ("all", "own_all")))
        rows = rows.withColumn(f"p_{name}", F.when(of > 0, others / of).otherwise(0.0)).drop("alike", "all", "own", "own_all", f"in_{name}")
    return rows.select("split", *_per_expert("p"), *_per_expert("gate"))


def mixture(weights: list[Column]) -> Column:
    """Probability of a row's bucket under the mixture."""
    terms = [weight * F.col(p) for weight, p in zip(weights, _per_expert("p"))]
    return F.greatest(sum(terms[1:], terms[0]), F.lit(FLOOR))


def _newton_step(weights: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> np.ndarray:
    """The weights, none negative and of sum 1, that maximise slope . d - d . bend . d / 2 for d = new - old weights."""
    best, found = -np.inf, weights
    for size in range(1, len(weights) + 1):
        for free in map(list, combinations(range(len(weights)), size)):  # the others are 0
            system = np.zeros((size + 1, size + 1))
            system[:size, :size] = bend[np.ix_(free, free)] + 1e-12 * np.eye(size)
            system[:size, size] = system[size, :size] = 1
            new = np.zeros_like(weights)
            new[free] = np.linalg.lstsq(system, np.append((slope + bend @ weights)[free], 1), rcond=None)[0][:size]
            step = new - weights
            gain = slope @ step - step @ bend @ step / 2
            if new.min() >= -1e-12 and gain > best:
                best, found = gain, np.maximum(new, 0)
    return found / found.sum()


def learn_weights(rows: DataFrame, steps: int = 30, precision: float = 1e-10) -> np.ndarray:
    """The weights of the experts under which ``rows`` are most likely."""
    names = _per_expert("p")
    rows = rows.where(F.greatest(*names) > 0).select(*names)  # no weights help the others
    weights = np.full(len(names), 1 / len(names))

    def likelihood(tried: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        mixed = mixture([F.lit(float(w)) for w in tried])
        parts = [F.col(name) / mixed for name in names]
        sums = rows.agg(F.avg(F.log(mixed)), *[F.avg(a) for a in parts], *[F.avg(a * b) for a in parts for b in parts]).first()
        return sums[0], np.array(sums[1:1 + len(names)]), np.array(sums[1 + len(names):]).reshape(len(names), -1)

    if rows.isEmpty():
        return weights
    now, slope, bend = likelihood(weights)
    for _ in range(steps):
        aim, share = _newton_step(weights, slope, bend), 1.0
        while share > 1e-6:
            tried = weights + share * (aim - weights)
            then = likelihood(tried)
            if then[0] >= now:
                break
            share /= 4
        else:
            break
        gained, weights, (now, slope, bend) = then[0] - now, tried, then
        if gained < precision:
            break
    return weights


def train_price_mixture(scores: DataFrame) -> DataFrame:
    """Per gate and split: rows, mean log likelihood of the observed bucket, and mean weight of each expert."""
    rows = expert_probabilities(scores).checkpoint()
    learnt = [F.lit(float(w)) for w in learn_weights(rows.where(F.col("split") == "train"))]
    gates = {"learnt": learnt, "contributions": [F.col(gate) for gate in _per_expert("gate")]}
    reports = [rows.groupBy(F.lit(gate).alias("gate"), "split").agg(
        F.count("*").alias("n"), F.avg(F.log(mixture(weights))).alias("log_likelihood"),
        *[F.avg(weight).alias(name) for weight, name in zip(weights, _per_expert("w"))]) for gate, weights in gates.items()]
    return reports[0].unionByName(reports[1])


def run_train_price_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    new_folder(spark, "mixture")  # sets the checkpoint folder
    return train_price_mixture(read_table(spark, data_dir, "listing_scores"))

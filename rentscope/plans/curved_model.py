"""Additive price model whose axis effects may bend and interact within an axis.

It starts from the straight-line additive model. Boosted trees are then fitted
to what is left of the target, one axis after the other, and each ensemble sees the features of
its own axis only. An axis contributes its straight-line part plus its trees, so the prediction is
still exactly intercept + the six contributions, and changing the features of
one axis moves no other contribution.

A fifth of the training listings (never validation rows) is kept out of the trees. It tells when to
stop adding trees and what share of an ensemble's answer to take over: the share that leaves the least
error there. If that is nothing, the axis keeps its straight line. Listings are
kept out whole, because rows of one listing differ in little but the month.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.plans.models import AdditiveModel, fit_additive, model_rows, prepare_features, split_metrics
from rentscope.session import new_folder
from rentscope.sources.tables import read_table

# Axes in the order in which their trees are fitted: those with numbers that can bend first.
TREE_AXES = ["size_capacity", "location", "quality", "amenities", "description", "seasonality"]


@dataclass
class Bend:
    """The trees of one axis and the share of their answer that counts."""

    axis: str
    share: float
    trees: GBTRegressionModel

    def answer(self, feats: DataFrame) -> DataFrame:
        """``feats`` with the answer of the trees in ``_bend``."""
        return self.trees.setFeaturesCol(f"f_{self.axis}").setPredictionCol("_bend").transform(feats)

    def add(self, scored: DataFrame) -> DataFrame:
        """Add the share to the axis's contribution and to the prediction."""
        return self.answer(scored).withColumns({name: F.col(name) + self.share * F.col("_bend")
                                                for name in (f"p_{self.axis}", "prediction")}).drop("_bend")


@dataclass
class CurvedAdditiveModel:
    """The straight-line model and, in order of fitting, the bends of the axes that have any."""

    linear: AdditiveModel
    bends: list[Bend] = field(default_factory=list)

    def contributions(self, feats: DataFrame) -> DataFrame:
        """Add p_<axis>, prediction and predicted price, as the straight-line model does."""
        scored = self.linear.contributions(feats)
        for bend in self.bends:
            scored = bend.add(scored)
        return scored.withColumn("predicted_price", F.expm1(F.col("baseline") + F.col("prediction")))

    def save(self, path: str) -> None:
        """Write the feature state, the straight-line model and the trees below ``path``."""
        self.linear.save(path)
        for at, bend in enumerate(self.bends):
            bend.trees.write().overwrite().save(os.path.join(path, f"trees_{at}"))
        self.linear.axes.baseline.sparkSession.createDataFrame(
            [(at, bend.axis, bend.share) for at, bend in enumerate(self.bends)], "at int, axis string, share double") \
            .coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "bends"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> CurvedAdditiveModel:
        """A saved model, ready to score."""
        order = spark.read.parquet(os.path.join(path, "bends")).orderBy("at").collect()  # six rows at most
        return CurvedAdditiveModel(AdditiveModel.load(spark, path), [
            Bend(row.axis, row.share, GBTRegressionModel.load(os.path.join(path, f"trees_{row.at}"))) for row in order])


def fit_bends(linear: AdditiveModel, feats: DataFrame, rounds: int = 8, depth: int = 3, seed: int = 7) -> CurvedAdditiveModel:
    """Fit one tree ensemble per axis to the training rows of ``feats`` (with axis vectors and target)."""
    straight = linear.contributions(feats.where(F.col("split") == "train")) \
        .withColumn("_outside", F.pmod(F.xxhash64(F.lit("outside"), "listing_id"), F.lit(5)) == 0).persist()
    scored = straight
    model = CurvedAdditiveModel(linear)
    if scored.where("_outside").isEmpty() or scored.where("not _outside").isEmpty():
        return model  # too few listings to tell a bend from noise
    for axis in TREE_AXES:
        left = F.col("target") - F.col("prediction")
        booster = GBTRegressor(featuresCol=f"f_{axis}", labelCol="_left", validationIndicatorCol="_outside", maxIter=rounds,
                               maxDepth=depth, stepSize=0.3, minInstancesPerNode=20, subsamplingRate=0.8, seed=seed)
        bend = Bend(axis, 1.0, booster.fit(scored.select(f"f_{axis}", "_outside", left.alias("_left"))))
        # the least squares factor of the answer on the listings kept out
        best = F.try_divide(F.sum(left * F.col("_bend")), F.sum(F.col("_bend") * F.col("_bend")))
        bend.share = min(1.0, bend.answer(scored.where("_outside")).agg(best).first()[0] or 0.0)
        if bend.share > 0:
            scored = bend.add(scored)
            model.bends.append(bend)
    straight.unpersist()
    return model


def train_curved_additive_model(scores: DataFrame, snapshots: DataFrame, model_path: str) -> DataFrame:
    """Fit straight and curved effects on training rows, save the curved model, and report both per split.

    The curved rows are scored with the model as loaded from ``model_path``.
    """
    spark = scores.sparkSession
    axes, feats = prepare_features(model_rows(scores, snapshots))
    linear, straight = fit_additive(axes, feats)
    fit_bends(linear, feats).save(model_path)
    curved = CurvedAdditiveModel.load(spark, model_path).contributions(feats)
    report = split_metrics(straight).withColumn("effects", F.lit("linear")) \
        .unionByName(split_metrics(curved).withColumn("effects", F.lit("curved"))) \
        .select("effects", "split", "n", "rmse", "mape")
    report = spark.createDataFrame(report.collect(), report.schema)  # four rows
    feats.unpersist()
    axes.baseline.unpersist()
    return report


def run_train_curved_additive_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_curved_additive_model(read_table(spark, data_dir, "listing_scores"),
                                       read_table(spark, data_dir, "listing_snapshots"), new_folder(spark, "curved-model"))

"""Models over located and categorised events, trained with Spark ML."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.time import utc_day_of_week
from roadpulse.operators.geo import located
from roadpulse.operators.reports import hour_of_time
from roadpulse.schema import DATE, KEY, MUNICIPALITY, SUBSTANCE, TIME, TYPE, X, Y

NO_SUBSTANCE = "neither"
MISSING = "(missing)"


def hotspot_kmeans(ev: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Partition located events into ``k`` spatial clusters (Spark ML k-means).

    Coordinates are scaled so that one unit is about the same ground
    distance on both axes at the data's mean latitude. Returns one row per
    cluster: its centre, its number of events and the mean distance of its
    events to the centre in degrees of latitude, as sites for cameras or
    enforcement.
    """
    points = located(ev).select(KEY, X, Y)
    mean_lat = points.agg(F.avg(Y)).first()[0] or 0.0
    scale = math.cos(math.radians(mean_lat))
    features = VectorAssembler(inputCols=["_sx", "_sy"], outputCol="features").transform(
        points.withColumn("_sx", F.col(X) * F.lit(scale)).withColumn("_sy", F.col(Y))
    )
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(features)
    centres = [(i, float(c[0]) / scale, float(c[1])) for i, c in enumerate(model.clusterCenters())]
    assigned = model.transform(features)
    centre_x = F.element_at(F.array(*[F.lit(c[1]) for c in centres]), F.col("cluster") + 1)
    centre_y = F.element_at(F.array(*[F.lit(c[2]) for c in centres]), F.col("cluster") + 1)
    spread = F.sqrt(F.pow((F.col(X) - centre_x) * F.lit(scale), 2) + F.pow(F.col(Y) - centre_y, 2))
    return (
        assigned.groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.first(centre_y).alias("center_lat"),
            F.first(centre_x).alias("center_lon"),
            F.avg(spread).alias("mean_spread_deg"),
        )
        .select(F.col("cluster").cast("int").alias("cluster"), "center_lat", "center_lon", "events", "mean_spread_deg")
    )


def substance_features(ev: DataFrame) -> DataFrame:
    """Model inputs per event: hour, weekday, municipality, type and the label."""
    label = F.when(F.col(SUBSTANCE).isNull(), F.lit(None)).when(F.col(SUBSTANCE) == NO_SUBSTANCE, 0.0).otherwise(1.0)
    return ev.select(
        KEY,
        F.coalesce(hour_of_time(F.col(TIME)), F.lit(-1)).cast("string").alias("hour"),
        F.coalesce(utc_day_of_week(F.col(DATE)), F.lit(-1)).cast("string").alias("weekday"),
        F.coalesce(F.nullif(F.col(MUNICIPALITY), F.lit("")), F.lit(MISSING)).alias("place"),
        F.coalesce(F.nullif(F.col(TYPE), F.lit("")), F.lit(MISSING)).alias("kind"),
        label.alias("label"),
    )


def substance_pipeline() -> Pipeline:
    cats = ["hour", "weekday", "place", "kind"]
    indexer = StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in cats], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def substance_involvement_model(ev: DataFrame, train: DataFrame | None = None) -> DataFrame:
    """Probability of drug or alcohol involvement for every event.

    A logistic regression on one-hot hour of the estimated time, UTC
    weekday, municipality and occurrence type, trained on events whose
    category is known (``train``, default all of them) and applied to all
    events. The label is any category other than ``neither``.
    """
    rows = substance_features(ev)
    training = substance_features(train) if train is not None else rows
    fitted = substance_pipeline().fit(training.where(F.col("label").isNotNull()))
    scored = fitted.transform(rows)
    return scored.select(
        KEY,
        vector_to_array("probability").getItem(1).alias("involvement_probability"),
        F.col("label").cast("int").alias("known_involvement"),
    )

"""Data-driven customer segments: k-means over spend, purchase count and average purchase.

Features are standardised so that no single scale dominates, and clusters are
numbered by ascending mean spend of their centre (0 = lowest spend). Spark ML
runs the iterations on the executors; the per-customer features are
checkpointed first, so each iteration rescans a small table, not the sales.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.reports import customer_segments
from ledgerlens.session import shared_root

FEATURES = ["total_spend", "num_purchases", "avg_purchase_value"]


def customer_clusters(sales: DataFrame, k: int = 4, seed: int = 11, max_iter: int = 30) -> DataFrame:
    """Per customer: the three features and ``cluster`` in 0..k-1, ordered by centre spend."""
    shared_root(sales.sparkSession)
    features = (customer_segments(sales)
                .select("customer_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                         for c in FEATURES])
                .checkpoint(eager=True))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed, maxIter=max_iter),
    ])
    model = pipeline.fit(features)
    scaler, kmeans = model.stages[1], model.stages[2]
    spend_mean, spend_std = float(scaler.mean[0]), float(scaler.std[0])
    centres = [float(c[0]) * spend_std + spend_mean for c in kmeans.clusterCenters()]
    order = sorted(range(len(centres)), key=lambda i: centres[i])
    relabel = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    return (model.transform(features)
            .select("customer_id", *FEATURES, relabel[F.col("_cluster")].cast("int").alias("cluster")))

"""How many customer segments fit, and how much the high-risk label depends on that number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.segmentation import best_of_kmeans, cluster_profile, kmeans_points, rfm_log_scaled, riskiest_cluster
from riskloom.schema import CLUSTER, CUSTOMER_KEY

STUDY = "clusters int, cost double, silhouette double, high_risk long, same_label double"


def segment_count_study(
    rfm: DataFrame, counts: Sequence[int] = (2, 3, 4, 5, 6), usual: int = 3, starts: int = 10, seed: int = 42, max_iter: int = 300
) -> DataFrame:
    """One row for each number of clusters: fit, silhouette, high-risk customers, and labels shared with the usual number.

    cost is the sum of squared distances to the cluster means. The silhouette uses squared distances; where all points
    fall into one cluster it is 0. same_label is null if no customer has a cluster.
    """
    scaled = rfm_log_scaled(rfm)
    points = kmeans_points(scaled)
    fits, placed = {}, points
    for k in sorted({*counts, usual}):
        model = best_of_kmeans(points, k, starts, seed, max_iter).setPredictionCol(f"cluster_{k}")
        placed = model.transform(placed)
        fits[k] = model.summary.trainingCost
    placed = placed.checkpoint()
    customers = rfm.join(placed.drop("features"), CUSTOMER_KEY).checkpoint()
    # One row for each cluster at most comes back from a profile.
    riskiest = {k: riskiest_cluster(cluster_profile(customers.withColumn(CLUSTER, F.col(f"cluster_{k}")))).first()[CLUSTER] for k in fits}
    risky = {k: F.col(f"cluster_{k}") == cluster for k, cluster in riskiest.items()}
    found = customers.agg(
        *[F.count_if(risky[k]).alias(f"high_risk_{k}") for k in counts],
        *[F.avg((risky[k] == risky[usual]).cast("int")).alias(f"same_{k}") for k in counts],
    ).first()
    rows = []
    for k in counts:
        several = placed.select(f"cluster_{k}").distinct().count() > 1
        silhouette = ClusteringEvaluator(predictionCol=f"cluster_{k}").evaluate(placed) if several else 0.0
        rows.append((k, float(fits[k]), silhouette, found[f"high_risk_{k}"], found[f"same_{k}"]))
    return rfm.sparkSession.createDataFrame(rows, STUDY)

"""RFM segmentation of buyers, giving a finer breakdown than active or inactive."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillbook.analytics.clients import compute_rfm_metrics
from tillbook.learning.features import (
    assemble_vector,
    repartition_deterministically,
    clipped_log1p,
    standardize_features,
)
from tillbook.session import materialize


def segment_buyers(carts: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each buyer's recency, frequency and revenue, with a k-means ``segment`` based on those metrics.

    Frequency and revenue are log-transformed so that a single outlier does not form its own cluster.
    If all features are constant, every buyer is assigned to segment 0.
    """
    rfm_df = materialize(compute_rfm_metrics(carts))
    features = standardize_features(
        rfm_df,
        [
            "recence_jours",
            clipped_log1p("nombre_paniers"),
            clipped_log1p("chiffre_affaires"),
        ],
    )
    if not features:
        return rfm_df.withColumn("segment", lit(0))
    features_df = rfm_df.withColumn("features", assemble_vector(features))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    )
    return (
        kmeans.fit(
            repartition_deterministically(features_df, "client_id", rfm_df.count())
        )
        .transform(features_df)
        .drop("features")
    )

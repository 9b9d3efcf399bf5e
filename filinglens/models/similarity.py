"""Nearest-neighbour search and clustering of companies by size and profitability."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.functions.valuation import clamp
from filinglens.operators.neighbours import find_nearest_neighbours
from filinglens.scratch import materialize

# Ten percentage points of margin carry the same weight as a tenfold difference in revenue.
MARGIN_WEIGHT = 10

# Restart k-means with the next seed while the unexplained share of variance exceeds the threshold.
SEEDS = (1, 2, 3, 4)
GOOD_FIT_THRESHOLD = 0.23


def build_company_features(kpis: DataFrame) -> DataFrame:
    """Compute `size_score` and `margin_score` for each company with positive revenue and non-null EBITDA."""
    margin = clamp(F.try_divide("ttm_ebitda", "ttm_revenue"), 1.0)
    return kpis.filter("ttm_revenue > 0 AND ttm_ebitda IS NOT NULL").select(
        "cik",
        F.log10("ttm_revenue").alias("size_score"),
        (MARGIN_WEIGHT * margin).alias("margin_score"),
    )


def find_similar_companies(features: DataFrame, n_peers: int = 5) -> DataFrame:
    """Return each company's `n_peers` exact nearest neighbours."""
    nearest = find_nearest_neighbours(
        features.selectExpr("cik AS id", "size_score AS x", "margin_score AS y"),
        n_peers,
    )
    return nearest.selectExpr(
        "id AS cik",
        "rank AS peer_rank",
        "neighbour AS peer_cik",
        "distance AS peer_distance",
    )


def cluster_companies(features: DataFrame, n_clusters: int = 8) -> DataFrame:
    """Add a zero-based `cluster_id` assigned by k-means."""
    features = materialize(features)
    total_sum_of_squares = features.selectExpr(
        "count(*) * (var_pop(size_score) + var_pop(margin_score))"
    ).first()[0]
    if not total_sum_of_squares:
        return features.withColumn("cluster_id", F.lit(0))
    vectors = VectorAssembler(
        inputCols=["size_score", "margin_score"], outputCol="features"
    ).transform(features)
    models = []
    for seed in SEEDS:
        models.append(
            KMeans(
                k=n_clusters,
                seed=seed,
                maxIter=50,
                tol=0.01,
                predictionCol="cluster_id",
            ).fit(vectors)
        )
        if models[-1].summary.trainingCost <= GOOD_FIT_THRESHOLD * total_sum_of_squares:
            break
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )

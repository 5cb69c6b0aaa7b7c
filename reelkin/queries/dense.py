"""Nearest-neighbour search and clustering queries on dense numeric vectors."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.approximate import approximate_search
from reelkin.operators.clustering import fit_clusters
from reelkin.operators.exact import exact_search
from reelkin.operators.neighbors import SearchStrategy, find_neighbors
from reelkin.operators.silhouette import silhouette_by_cluster
from reelkin.plans.archetypes import save_numeric_profiles
from reelkin.queries import inputs
from reelkin.settings import ClusterSettings
from reelkin.sources.workspace import Workspace


def dense_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's 10 exact nearest neighbours by cosine similarity."""
    return _find_cosine_neighbors(spark, data_dir, exact_search)


def dense_neighbors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's 10 approximate nearest cosine neighbours, for tables too large for exact search."""
    return _find_cosine_neighbors(spark, data_dir, approximate_search)


def dense_metric_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's 10 exact nearest neighbours by Euclidean, Manhattan and Chebyshev distance."""
    vectors = inputs.read_embeddings(spark, data_dir)
    neighbors = find_neighbors(
        vectors.rows, vectors, metrics=["euclidean", "manhattan", "chebyshev"]
    )
    return neighbors.select("metric", "vec_id", "rank", "neighbor_id", "score")


def dense_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the L2-normalized vectors to 12 clusters using k-means."""
    return fit_clusters(inputs.read_embeddings(spark, data_dir)).labels


def dense_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the unnormalized vectors to 12 clusters using exact Ward linkage."""
    return fit_clusters(
        inputs.read_embeddings(spark, data_dir),
        ClusterSettings("ward", use_cosine=False),
    ).labels


def dense_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the input labels on L2-normalized vectors, per label and overall."""
    vectors = inputs.read_embeddings(spark, data_dir).scaled()
    labelled = vectors.with_rows(vectors.rows.withColumnRenamed("label", "cluster"))
    return silhouette_by_cluster(labelled).withColumnRenamed("cluster", "label")


def dense_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the 12 dimensions with the highest mean for each input label."""
    vectors = inputs.read_embeddings(spark, data_dir)
    labels = vectors.rows.selectExpr("vec_id", "int(label) AS cluster")
    return save_numeric_profiles(Workspace.temporary(spark), vectors, labels)


def _find_cosine_neighbors(
    spark: SparkSession, data_dir: str, strategy: SearchStrategy
) -> DataFrame:
    vectors = inputs.read_embeddings(spark, data_dir)
    neighbors = find_neighbors(vectors.rows, vectors, strategy=strategy)
    return neighbors.selectExpr(
        "vec_id", "rank", "neighbor_id", "score AS cosine_similarity"
    )

"""Jobs for 2D projection and nearest-neighbour search of author embeddings."""

from pyspark.sql import DataFrame, SparkSession

from chattermap.operators.neighbour_graph import TARGET_RECALL
from chattermap.operators.neighbours import (
    DEFAULT_NUM_NEIGHBOURS,
    find_nearest_neighbours,
)
from chattermap.operators.pca import with_principal_components
from chattermap.operators.tsne import PERPLEXITY, with_tsne_coordinates
from chattermap.operators.vector_set import SEED
from chattermap.sources.inputs import Dataset
from chattermap.sources.tables import Output
from chattermap.sources.workspace import materialize


def with_plot_attributes(coordinates: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return scatter plot data: coordinates, cluster (for colour) and post count (for size)."""
    joined = coordinates.join(clusters.select("user_id", "cluster"), "user_id", "left")
    return joined.select("user_id", "x", "y", "cluster", "cast_count")


def project_2d(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    perplexity: float = PERPLEXITY,
    seed: int = SEED,
) -> DataFrame:
    """Project the saved author vectors with t-SNE and write the ``tsne_coordinates`` report."""
    data = Dataset(spark, data_dir)
    coordinates = with_tsne_coordinates(data.author_vectors, perplexity, seed)
    plot_data = materialize(with_plot_attributes(coordinates, data.author_clusters))
    Output(spark, output_dir).csv("tsne_coordinates").replace(plot_data)
    return plot_data


def pca_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast linear projection of the saved author vectors using two-component PCA."""
    vectors = Dataset(spark, data_dir).author_vectors
    return with_principal_components(vectors).select("user_id", "x", "y")


def similar_users(
    spark: SparkSession, data_dir: str, count: int = DEFAULT_NUM_NEIGHBOURS
) -> DataFrame:
    """Find each author's exact nearest neighbours."""
    return find_nearest_neighbours(Dataset(spark, data_dir).author_vectors, count)


def similar_users_approx(
    spark: SparkSession,
    data_dir: str,
    count: int = DEFAULT_NUM_NEIGHBOURS,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Find each author's approximate nearest neighbours, targeting the given ``recall``."""
    return find_nearest_neighbours(
        Dataset(spark, data_dir).author_vectors, count, recall
    )


SIMILAR_USERS_SQL = """
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(distance, 6), neighbour_id)::INT
           AS rank,
       neighbour_id, distance
FROM (SELECT a.user_id, b.user_id AS neighbour_id,
             list_distance(a.embedding, b.embedding) AS distance
      FROM author_vectors a JOIN author_vectors b ON a.user_id <> b.user_id)
QUALIFY rank <= 10"""

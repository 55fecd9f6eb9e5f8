"""Jobs that compare sellers."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import sellers
from offerlens.sources.tables import read_table


def platform_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by how often they have a search's lowest price."""
    return sellers.leaderboard(read_table(spark, data_dir, "offers"))


def platform_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sellers pairwise on the searches in which both have an offer."""
    return sellers.head_to_head(read_table(spark, data_dir, "offers"))


def platform_price_levels(
    spark: SparkSession, data_dir: str, *, passes: int = 20
) -> DataFrame:
    """Estimate each seller's relative price level, controlling for product mix."""
    return sellers.price_levels(read_table(spark, data_dir, "offers"), passes)


def recommendation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deal counts and savings by seller and recommendation, with subtotals."""
    return sellers.recommendation_mix(read_table(spark, data_dir, "offers"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles per seller and across all sellers."""
    return sellers.price_quantiles(read_table(spark, data_dir, "offers"))


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of each seller's listings and searches, per week and overall."""
    return sellers.distinct_listings(read_table(spark, data_dir, "offers"))

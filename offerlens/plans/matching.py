"""Entity resolution jobs for searches, titles and seller names."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.functions.links import SEARCH_URL
from offerlens.operators import products, related, seller_names, titles
from offerlens.sources.tables import read_table


def related_searches(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the top ``count`` related searches for each search by Jaccard similarity of their listings."""
    return related.related_searches(read_table(spark, data_dir, "offers"), count)


def search_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster searches into product families using connected components over shared listings."""
    clusters = related.search_clusters(read_table(spark, data_dir, "offers"))
    return clusters.select("query_key", "cluster_key", "cluster_size")


def similar_titles(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.85
) -> DataFrame:
    """Find near-duplicate titles as candidate product matches."""
    return titles.similar_titles(read_table(spark, data_dir, "offers"), threshold)


def match_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve listings to products and variants, and compare each price with the lowest for the same variant."""
    offers = read_table(spark, data_dir, "offers")
    catalog = read_table(spark, data_dir, "product_catalog")
    return products.match_products(offers, catalog)


def merge_platform_names(
    spark: SparkSession, data_dir: str, *, search_url: str = SEARCH_URL
) -> DataFrame:
    """Map each seller's spelling variants, hostnames and marketplace shops to a canonical name."""
    offers = read_table(spark, data_dir, "offers")
    platforms = read_table(spark, data_dir, "platforms")
    return seller_names.merge_platform_names(offers, platforms, search_url)

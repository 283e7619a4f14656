"""Plans for analysing the graph of entities that co-occur in articles."""

from pyspark.sql import DataFrame, SparkSession

from newsvane.operators import communities, network
from newsvane.sources.tables import read_table


def entity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entity pairs that co-occur in at least two articles, with their counts and lift."""
    return network.compute_cooccurrence(_read_postings(spark, data_dir))


def related_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's top five related entities by Jaccard similarity of their article sets."""
    return network.related_entities(_read_postings(spark, data_dir))


def entity_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's weighted PageRank in the co-occurrence graph."""
    return network.influence(_read_postings(spark, data_dir))


def story_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group entities into stories using connected components over edges with high article overlap."""
    return network.find_story_components(_read_postings(spark, data_dir))


def entity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected entity communities for colouring and grouping the word clouds."""
    return communities.detect_entity_communities(_read_postings(spark, data_dir))


def _read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.build_postings(read_table(spark, data_dir, "mentions"))

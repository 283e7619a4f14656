"""Trend, sentiment and news agenda queries over historical mentions."""

from pyspark.sql import DataFrame, SparkSession

from newsvane.operators import agendas, enrichment, gazetteer, sketches, tone, trends
from newsvane.session import materialize_to_parquet
from newsvane.sources.tables import read_table


def trending_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top 20 entities by article growth in the latest hour versus the previous hour."""
    return trends.trending_entities(_read_mentions(spark, data_dir))


def entity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find half-hour windows where an entity's coverage spikes above its trailing three-hour average."""
    return trends.entity_bursts(_read_mentions(spark, data_dir))


def entity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 12-hour time series of coverage, reach and sentiment for each country's top 10 entities."""
    return trends.entity_timeline(_read_mentions(spark, data_dir))


def entity_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country where each entity first appears and the lag until it appears in the others."""
    return trends.entity_spread(_read_mentions(spark, data_dir))


def coverage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and sentiment by country and hour, with subtotals and a grand total."""
    return trends.coverage_totals(_read_mentions(spark, data_dir))


def sentiment_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sharp changes in sentiment per country and entity."""
    return tone.sentiment_swings(_read_mentions(spark, data_dir))


def entity_polarization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sentiment distribution per country and entity to show polarization that the mean hides."""
    return tone.compute_polarization(_read_mentions(spark, data_dir))


def cross_country_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's sentiment for an entity with that of the other countries."""
    return tone.cross_country_sentiment(_read_mentions(spark, data_dir))


def outlet_slant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each outlet's sentiment for an entity with that of the other outlets."""
    return tone.outlet_slant(_read_mentions(spark, data_dir))


def distinctive_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's 20 most distinctive entities."""
    return agendas.distinctive_entities(_read_mentions(spark, data_dir))


def country_agenda_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise similarity of countries' news agendas."""
    return agendas.agenda_similarity(_read_mentions(spark, data_dir))


def category_entity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate entity coverage and sentiment by news category."""
    feed = read_table(spark, data_dir, "feed_documents")
    return enrichment.build_category_report(_read_mentions(spark, data_dir), feed)


def headline_prominence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often an entity mentioned in an article also appears in its headline or summary."""
    feed = read_table(spark, data_dir, "feed_documents")
    return enrichment.headline_prominence(_read_mentions(spark, data_dir), feed)


def unlisted_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate gazetteer entries: unlisted entities that appear in multiple articles."""
    entries = read_table(spark, data_dir, "gazetteer")
    return gazetteer.unlisted_entities(_read_mentions(spark, data_dir), entries)


def approx_entity_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the all-time distinct article count per country and entity."""
    return sketches.estimate_entity_reach(_read_mentions(spark, data_dir))


def approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per half hour and country, then estimate reach over longer periods from the sketches alone."""
    summaries = materialize_to_parquet(
        sketches.reach_summaries(_read_mentions(spark, data_dir)), "reach-summaries"
    )
    return sketches.roll_up_reach(summaries)


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, middle and upper quantiles of each entity's sentence scores."""
    return sketches.estimate_sentiment_quantiles(_read_mentions(spark, data_dir))


def _read_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mentions")

"""Plans for the per-country entity report and its derived views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvane.jobs.country_documents import CountryDocuments
from newsvane.jobs.history import backfill_daily_reports
from newsvane.jobs.publish import PublishedReport, ReportTable, publish_word_clouds
from newsvane.operators import display, enrichment, report_views, rollup, window_lines
from newsvane.session import materialize, new_work_dir
from newsvane.settings import RETENTION
from newsvane.sources.tables import read_table


def entity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute article counts and mean sentiment by country and entity over the latest two windows."""
    return rollup.entity_report(read_table(spark, data_dir, "mentions"))


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 entities per country by article count."""
    return report_views.top_entities(_articles(spark, data_dir))


def numbered_entity_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's articles with their row numbers and sentiment scores."""
    numbered = report_views.number_articles(_articles(spark, data_dir))
    return numbered.select(*rollup.REPORT_KEY, "url", "article_no", "sentiment")


def sample_entity_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased sample of up to ten articles per entity for short link lists."""
    return report_views.sample_articles(_articles(spark, data_dir))


def entity_extreme_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's highest- and lowest-sentiment articles with their headlines."""
    feed = read_table(spark, data_dir, "feed_documents")
    return enrichment.find_extreme_headlines(_articles(spark, data_dir), feed)


def spelling_merged_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report, merging entity names that differ only in case, accents or separators."""
    return report_views.spelling_merged_report(read_table(spark, data_dir, "mentions"))


def alias_resolved_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with each alias resolved to its canonical name."""
    return report_views.build_alias_resolved_report(
        read_table(spark, data_dir, "mentions"),
        read_table(spark, data_dir, "gazetteer"),
    )


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return half-hourly report snapshots for playback."""
    return rollup.report_history(read_table(spark, data_dir, "mentions"))


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the previous report, then apply and return the changes for the latest window."""
    mentions = read_table(spark, data_dir, "mentions")
    table = ReportTable(spark, new_work_dir(spark, "report-table"))
    table.load(rollup.build_previous_report(mentions))
    changes = materialize(rollup.compute_report_changes(mentions))
    table.apply(changes, "newest-window")
    return changes


def topic_backfill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily reports by reprocessing the entire topic."""
    reports = backfill_daily_reports(
        read_table(spark, data_dir, "news_messages", spread=True),
        read_table(spark, data_dir, "stop_words"),
        read_table(spark, data_dir, "polarity_lexicon"),
        new_work_dir(spark, "daily-reports"),
    )
    return reports.read().select(
        "report_date", *rollup.REPORT_KEY, "value", "avg_sentiment"
    )


def publish_nested_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report as nested JSON and read the entities back from the output files."""
    report = PublishedReport(spark, new_work_dir(spark, "report"))
    report.publish(_articles(spark, data_dir))
    return report.entities()


def publish_country_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and summarize per-country files before and after merging pending lines into the saved state."""
    documents = CountryDocuments(spark, new_work_dir(spark, "country-documents"))

    def publish_edition(edition: int, state: DataFrame) -> DataFrame:
        documents.publish(materialize(rollup.merge_windows(state).drop("score_count")))
        return materialize(
            documents.describe().select(F.lit(edition).alias("edition"), "*")
        )

    saved_state = read_table(spark, data_dir, "saved_state")
    lines = window_lines.validate_lines(
        read_table(spark, data_dir, "window_lines", spread=True)
    )
    pending = materialize(
        rollup.scores_to_state(
            window_lines.explode_groups(window_lines.get_valid_groups(lines))
        )
    )
    first_summary = publish_edition(1, rollup.evict_expired_windows(saved_state))
    return first_summary.union(
        publish_edition(2, rollup.merge_state(saved_state, pending, RETENTION))
    )


def word_cloud_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each country's word cloud data: title, panel, word sizes and colours."""
    styles = read_table(spark, data_dir, "country_styles")
    word_clouds = publish_word_clouds(
        entity_report(spark, data_dir), styles, new_work_dir(spark, "clouds")
    )
    return word_clouds.read().drop("panel")


def entity_tooltips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each entity's HTML tooltip with its name, article count, mean sentiment and numbered links."""
    return display.build_entity_tooltips(_articles(spark, data_dir))


def entity_tooltip_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate tooltips at 50 links per page to support entities with too many articles for one tooltip."""
    return display.build_tooltip_pages(_articles(spark, data_dir))


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.report_articles(read_table(spark, data_dir, "mentions"))

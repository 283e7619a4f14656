"""Reshape the report for the word-cloud page."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsvane.functions import markup
from newsvane.functions.arrays import mean_or_zero
from newsvane.operators.report_views import number_articles
from newsvane.operators.rollup import REPORT_KEY, build_flat_report
from newsvane.operators.skew import lookup_join, with_preceding_sum

ARTICLES_PER_LINE = 50_000

# Font size range, and the default panel settings for countries without a configured style.
MIN_FONT_SIZE = 12
MAX_FONT_SIZE = 24
DEFAULT_STYLE = {"width": 800, "height": 600, "title_color": "#fff"}


def nest_report(
    articles: DataFrame, articles_per_line: int = ARTICLES_PER_LINE
) -> DataFrame:
    """Nest articles by country and entity into ``country``, ``part``, ``first_entity_no``, ``entities``.

    Entities are sorted by ``value`` descending, then by name. Each appears once, with all its
    articles sorted by URL. A country with up to ``articles_per_line`` articles produces one row. A
    larger one starts a new ``part`` whenever its running total passes another multiple of that
    limit, so the output is deterministic. ``score_count``, if present, is summed per entity.
    """
    article_counts = articles.groupBy(*REPORT_KEY).agg(F.count("*").alias("value"))
    entity_lines = with_preceding_sum(
        article_counts, ["country"], [F.desc("value"), "name"], F.col("value"), "before"
    ).select(
        *REPORT_KEY, "value", F.expr(f"before div {articles_per_line}").alias("line")
    )
    line_window = Window.partitionBy("country").orderBy("line")
    part_numbers = (
        entity_lines.groupBy("country", "line")
        .count()
        .select(
            "country",
            "line",
            F.row_number().over(line_window).alias("part"),
            (F.sum("count").over(line_window) - F.col("count") + 1).alias(
                "first_entity_no"
            ),
        )
    )

    sum_columns = [name for name in articles.columns if name == "score_count"]
    url_sentiments = F.sort_array(F.collect_list(F.struct("url", "sentiment")))
    avg_sentiment = mean_or_zero(F.col("url_sentiments.sentiment")).alias(
        "avg_sentiment"
    )
    entity = F.struct("name", "value", avg_sentiment, *sum_columns, "url_sentiments")
    return (
        articles.groupBy(*REPORT_KEY)
        .agg(
            url_sentiments.alias("url_sentiments"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .join(entity_lines, list(REPORT_KEY))
        .groupBy("country", "line")
        .agg(
            F.collect_list(F.struct(-F.col("value"), entity.alias("entity"))).alias(
                "ranked"
            )
        )
        .join(part_numbers, ["country", "line"])
        .select(
            "country",
            "part",
            "first_entity_no",
            F.sort_array("ranked").entity.alias("entities"),
        )
    )


def flatten_report(nested: DataFrame) -> DataFrame:
    """Flatten a nested report to totals per country and name, dropping the article lists."""
    return nested.select("country", F.inline("entities")).drop("url_sentiments")


def explode_report_entities(nested: DataFrame) -> DataFrame:
    """Explode a nested report to one row per entity, with its position as ``entity_no``."""
    return nested.select(
        "country", "first_entity_no", F.posexplode("entities").alias("place", "entity")
    ).select(
        "country",
        "entity.name",
        (F.col("first_entity_no") + F.col("place")).alias("entity_no"),
        "entity.value",
        "entity.avg_sentiment",
        "entity.url_sentiments",
    )


def with_font_size(
    report: DataFrame, min_size: float = MIN_FONT_SIZE, max_size: float = MAX_FONT_SIZE
) -> DataFrame:
    """Add ``font_size`` by min-max scaling ``value`` per country, using the midpoint if all are equal."""
    value_ranges = report.groupBy("country").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    scaled_value = F.try_divide(
        F.col("value") - F.col("low"), F.col("high") - F.col("low")
    )
    font_size = min_size + (max_size - min_size) * F.coalesce(scaled_value, F.lit(0.5))
    return report.join(value_ranges, "country").select(
        *report.columns, font_size.alias("font_size")
    )


def with_country_attributes(report: DataFrame, styles: DataFrame) -> DataFrame:
    """Add each country's ``title`` and panel settings, filling missing settings with defaults."""
    styled = report.join(styles, "country", "left").fillna(DEFAULT_STYLE)
    return styled.withColumn("title", markup.country_title("country"))


def build_word_clouds(report: DataFrame, styles: DataFrame) -> DataFrame:
    """Return one row per word to render, with its font size, colour and panel settings."""
    return with_country_attributes(with_font_size(report), styles).select(
        *REPORT_KEY,
        "value",
        "font_size",
        "title",
        "width",
        "height",
        "title_color",
        "mask_file",
        markup.word_color(F.col("name"), F.col("palette")).alias("word_color"),
    )


def build_entity_tooltips(
    articles: DataFrame, links_per_part: int = 10_000
) -> DataFrame:
    """Build one tooltip per entity, with all its links in a single string.

    Links are sorted, numbered and rendered in parts, so the final task only concatenates them. The
    string still grows with the entity's article count; :func:`build_tooltip_pages` keeps the parts
    in separate rows.
    """
    return (
        _paginate_links(articles, links_per_part)
        .groupBy(*REPORT_KEY)
        .agg(
            F.sum("link_count").alias("value"),
            (F.sum("sentiment_sum") / F.sum("link_count")).alias("avg_sentiment"),
            _concat_in_order(F.col("page_no"), F.col("links")).alias("links"),
        )
        .select(*REPORT_KEY, "value", "avg_sentiment", *_tooltip_html_columns())
    )


def build_tooltip_pages(articles: DataFrame, links_per_page: int = 50) -> DataFrame:
    """Paginate each entity's tooltip into numbered pages, each with the header and that page's links."""
    pages = _paginate_links(articles, links_per_page)
    page_count = F.ceil(F.col("value") / links_per_page).alias("page_count")
    pages_with_totals = lookup_join(
        pages, build_flat_report(articles), REPORT_KEY, size="value"
    )
    return pages_with_totals.select(
        *REPORT_KEY, "page_no", page_count, *_tooltip_html_columns()
    )


def _paginate_links(articles: DataFrame, links_per_page: int) -> DataFrame:
    article_no = F.col("article_no")
    link = markup.format_tooltip_link(F.col("url"), article_no, F.col("sentiment"))
    return (
        number_articles(articles)
        .groupBy(*REPORT_KEY, F.ceil(article_no / links_per_page).alias("page_no"))
        .agg(
            F.count("*").alias("link_count"),
            F.sum("sentiment").alias("sentiment_sum"),
            _concat_in_order(article_no, link).alias("links"),
        )
    )


def _concat_in_order(sort_key: Column, html: Column) -> Column:
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct(sort_key, html.alias("html")))
    )
    return F.array_join(sorted_fragments.html, markup.LINK_SEPARATOR)


def _tooltip_html_columns() -> tuple[Column, Column]:
    return (
        markup.format_tooltip_header(F.col("name"), F.col("value")).alias("head_html"),
        F.concat(markup.format_tooltip_average(F.col("avg_sentiment")), "links").alias(
            "detail_html"
        ),
    )

"""Tests for the datasets that back the word cloud page."""

import html
import json
import math
import re
import statistics
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from newsvane import schemas
from newsvane.jobs.publish import (
    FLAT_REPORT_SCHEMA,
    PublishedReport,
    publish_word_clouds,
)
from newsvane.operators import display
from newsvane.operators.report_views import sample_articles
from newsvane.operators.rollup import report_articles
from newsvane.plans import report as plans
from newsvane.plans.report_sql import ENTITY_REPORT, PUBLISH_NESTED_REPORT
from newsvane.sources.tables import read_table
from tests.builders import collect_rows
from tests.comparison import assert_same_rows, fetch_sql_rows

ARTICLES_SCHEMA = "country string, name string, url string, sentiment double"
SKEWED_ARTICLES = [("peru", "Lima", f"u{n:03d}", n % 3 - 1.0) for n in range(120)] + [
    (country, f"Name {n % 9}", f"u{n}", 0.5)
    for country in ("peru", "chile")
    for n in range(12)
]


def read_json_lines(directory: str) -> list[dict]:
    files = Path(directory).rglob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_publish_overwrites_nested_report(spark, frame, tmp_path):
    report = PublishedReport(spark, str(tmp_path))
    report.publish(frame(ARTICLES_SCHEMA, [("chile", "Arica", "u", 1.0)]))
    report.publish(
        frame(
            ARTICLES_SCHEMA,
            [
                ("peru", "Cusco", "a", 1.0),
                ("peru", "Lima", "b", 0.5),
                ("peru", "Lima", "a", 0.0),
            ],
        )
    )
    lima_articles = [{"url": "a", "sentiment": 0.0}, {"url": "b", "sentiment": 0.5}]
    cusco_articles = [{"url": "a", "sentiment": 1.0}]
    entities = [
        {
            "name": "Lima",
            "value": 2,
            "avg_sentiment": 0.25,
            "url_sentiments": lima_articles,
        },
        {
            "name": "Cusco",
            "value": 1,
            "avg_sentiment": 1.0,
            "url_sentiments": cusco_articles,
        },
    ]
    assert read_json_lines(report.table.current_path()) == [
        {"country": "peru", "part": 1, "first_entity_no": 1, "entities": entities}
    ]

    report.publish(frame(ARTICLES_SCHEMA, []))
    assert read_json_lines(report.table.current_path()) == []
    assert report.totals().isEmpty()


def test_nest_report_splits_large_countries_at_entity_boundaries(frame, as_if_large):
    article_counts = {"Lima": 120, "B": 3, "A": 3, "C": 2, "D": 1}
    articles_df = frame(
        ARTICLES_SCHEMA,
        [
            ("peru", name, f"u{n}", 0.5)
            for name, count in article_counts.items()
            for n in range(count)
        ],
    )
    lines = sorted(collect_rows(display.nest_report(articles_df, articles_per_line=25)))
    assert [(*line[1:3], [entity["name"] for entity in line[3]]) for line in lines] == [
        (1, 1, ["Lima"]),
        (2, 2, ["A", "B"]),
        (3, 4, ["C", "D"]),
    ]
    assert {
        entity["name"]: len(entity["url_sentiments"])
        for line in lines
        for entity in line[3]
    } == article_counts


def test_published_report_is_complete_and_independent_of_partition_count(
    spark, large_sample_dir, configured, as_if_large, tmp_path
):
    articles_df = report_articles(
        read_table(spark, large_sample_dir, "mentions")
    ).checkpoint()
    outputs = []
    for num_partitions in ("1", "8"):
        report = PublishedReport(spark, str(tmp_path / num_partitions))
        with configured({"spark.sql.shuffle.partitions": num_partitions}):
            report.publish(articles_df.repartition(int(num_partitions)))
        outputs.append(
            sorted(
                read_json_lines(report.table.current_path()),
                key=lambda line: line["country"],
            )
        )

    assert outputs[0] == outputs[1]
    assert len(outputs[0]) == articles_df.select("country").distinct().count()
    entities = [entity for line in outputs[0] for entity in line["entities"]]
    assert all(entity["value"] == len(entity["url_sentiments"]) for entity in entities)
    assert sum(entity["value"] for entity in entities) == articles_df.count()


def test_word_clouds_scale_font_sizes_and_apply_style_defaults(spark, data_dir):
    expected_sql = f"""
        SELECT country, name, value,
            coalesce(12 + 12 * (value - min(value) OVER cloud)
                / nullif(max(value) OVER cloud - min(value) OVER cloud, 0), 18),
            coalesce(width, 800), coalesce(height, 600), coalesce(title_color, '#fff'), mask_file
        FROM ({ENTITY_REPORT}) LEFT JOIN country_styles USING (country)
        WINDOW cloud AS (PARTITION BY country)
    """
    clouds_df = plans.word_cloud_data(spark, data_dir)
    assert_same_rows(
        collect_rows(clouds_df.drop("title", "word_color")),
        fetch_sql_rows(expected_sql, data_dir),
    )

    palettes = dict(
        fetch_sql_rows("SELECT country, palette FROM country_styles", data_dir)
    )
    for country, title, color in collect_rows(
        clouds_df, "country", "title", "word_color"
    ):
        assert title.lower() == country.lower()
        if palettes.get(country):
            assert color in palettes[country]
        else:
            assert (
                max(map(int, re.fullmatch(r"rgb\((\d+),(\d+),(\d+)\)", color).groups()))
                <= 160
            )


def test_word_cloud_output_has_one_partition_per_country(frame, tmp_path):
    styles_df = frame(schemas.COUNTRY_STYLES_SCHEMA, [])
    for countries in (["gone"], ["", "brazil", "Brazil", "../up"]):
        report_df = frame(
            FLAT_REPORT_SCHEMA, [(country, "Lima", 1, 0.0) for country in countries]
        )
        clouds_table = publish_word_clouds(report_df, styles_df, str(tmp_path))
    panels = [
        read_json_lines(directory)
        for directory in Path(clouds_table.current_path()).glob("panel=*")
    ]
    assert sorted(record["country"] for (record,) in panels) == sorted(countries)


def test_tooltips_list_all_articles_as_escaped_numbered_links(spark, data_dir):
    def escape_html(text: str) -> str:
        return html.escape(text).replace("&#x27;", "&#39;")

    score_pattern = re.compile(r"(?<=[ ;])-?\d\.\d{6}(?=<br>|$)")
    tooltips = {
        row[:2]: row[4:] for row in collect_rows(plans.entity_tooltips(spark, data_dir))
    }
    expected = fetch_sql_rows(PUBLISH_NESTED_REPORT, data_dir)
    assert len(tooltips) == len(expected)
    for country, name, _, value, avg_sentiment, articles in expected:
        header, detail = tooltips[country, name]
        links = [
            f'<a href="{escape_html(article["url"])}">Notícia {number}</a> - Sentiment: S'
            for number, article in enumerate(articles, start=1)
        ]
        scores = [avg_sentiment, *(article["sentiment"] for article in articles)]
        assert (
            header
            == f'<div class="tooltip-title">{escape_html(name)}</div>Count: &nbsp;&nbsp;{value}<br>'
        )
        assert score_pattern.sub("S", detail) == "<br>".join(
            ["Average sentiment: &nbsp;&nbsp;S", *links]
        )
        assert list(map(float, score_pattern.findall(detail))) == pytest.approx(
            scores, abs=1e-6
        )


def test_tooltips_are_independent_of_chunk_size(frame, as_if_large):
    articles_df = frame(ARTICLES_SCHEMA, SKEWED_ARTICLES)
    chunked_df = display.build_entity_tooltips(articles_df, links_per_part=7)
    assert_same_rows(
        collect_rows(chunked_df),
        collect_rows(display.build_entity_tooltips(articles_df)),
    )


def test_tooltip_pages_concatenate_to_full_tooltip(spark, sample_dir):
    expected_df = plans.entity_tooltips(spark, sample_dir).drop(
        "value", "avg_sentiment"
    )
    merged, page_counts = {}, set()
    for *key, page, page_count, header, detail in sorted(
        collect_rows(plans.entity_tooltip_pages(spark, sample_dir))
    ):
        assert detail.count("<a ") <= 50 and page <= page_count
        page_counts.add(page_count)
        links = detail[detail.index("<br>") :]
        merged[*key, header] = detail if page == 1 else merged[*key, header] + links
    assert max(page_counts) > 1
    assert_same_rows(
        [(*key, detail) for key, detail in merged.items()], collect_rows(expected_df)
    )


def test_samples_up_to_ten_distinct_articles_per_entity(spark, data_dir):
    sampled_urls = defaultdict(list)
    for country, name, url, value in collect_rows(
        plans.sample_entity_articles(spark, data_dir)
    ):
        sampled_urls[country, name, value].append(url)
    for country, name, _, value, _, articles in fetch_sql_rows(
        PUBLISH_NESTED_REPORT, data_dir
    ):
        urls = sampled_urls.pop((country, name, value))
        assert len(urls) == len(set(urls)) == min(value, 10)
        assert set(urls) <= {article["url"] for article in articles}
    assert not sampled_urls


def test_sampling_is_uniform_and_deterministic(frame):
    articles = [
        ("peru", f"Name {name}", f"{n:02d}", 0.0)
        for name in range(300)
        for n in range(40)
    ]
    sample = sorted(collect_rows(sample_articles(frame(ARTICLES_SCHEMA, articles))))
    assert sample == sorted(
        collect_rows(sample_articles(frame(ARTICLES_SCHEMA, articles[::-1])))
    )
    sampled_indices = [int(url) for _, _, url, _ in sample]
    assert abs((statistics.mean(sampled_indices) + 0.5) / 40 - 0.5) < 1 / math.sqrt(
        len(sampled_indices)
    )
    assert all(45 < Counter(sampled_indices)[index] < 105 for index in range(40))

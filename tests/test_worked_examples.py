"""Query tests on small inputs with hand-computed results, focused on ties and boundary conditions."""

from datetime import timedelta
from math import sqrt

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from newsvane.cli import QUERIES
from newsvane.schemas import TABLE_SCHEMAS
from tests.builders import (
    LEXICON,
    STOP_WORDS,
    make_arrow_table,
    at,
    make_document,
    mention,
    object_id,
    collect_rows,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def expect(spark, tmp_path):
    """Run a query on the given tables and assert that it returns the expected schema and rows."""

    def assert_result(
        query_name: str,
        expected_ddl: str,
        expected_rows: list[tuple],
        **tables: list[tuple],
    ) -> None:
        for table_name, rows in tables.items():
            pq.write_table(
                make_arrow_table(TABLE_SCHEMAS[table_name], rows),
                tmp_path / f"{table_name}.parquet",
            )
        result_df = QUERIES[query_name](spark, str(tmp_path))
        assert (
            result_df.schema.simpleString()
            == StructType.fromDDL(expected_ddl).simpleString()
        )
        assert_same_rows(collect_rows(result_df), expected_rows)

    return assert_result


def make_mentions(
    urls,
    event_time: str | None = "10:00",
    entity: str = "Lima",
    region: str = "peru",
    sentiment=0.5,
):
    return [mention(url, event_time, entity, region, sentiment) for url in urls]


def make_mention_with_arrival(
    url: str, event_time: str, arrival_time: str, region: str = "peru"
) -> tuple:
    return ("Lima", 0.0, url, region, at(event_time), at(arrival_time))


def test_trending_requires_strict_increase_and_breaks_ties_by_count_then_name(expect):
    mentions = (
        make_mentions("aa", "10:00", "B")
        + make_mentions("a", "09:30", "A")
        + make_mentions("z", "08:29:59", "A")
    )
    mentions += make_mentions("abc", "10:29", "C") + make_mentions("a", "08:30", "C")
    mentions += make_mentions("a", "10:00", "Flat") + make_mentions(
        "b", "09:29:59", "Flat"
    )
    expect(
        "trending_entities",
        "region string, entity string, place int, articles_now long, articles_before long, growth double",
        [
            ("peru", "C", 1, 3, 1, 2.0),
            ("peru", "A", 2, 1, 0, 2.0),
            ("peru", "B", 3, 1, 0, 2.0),
        ],
        mentions=mentions,
    )


def test_burst_is_detected_at_exactly_three_times_baseline(expect):
    mentions = (
        make_mentions("abcdef", "07:00", "Equal")
        + make_mentions("xy", "06:59", "Equal")
        + make_mentions("abc", "10:00", "Equal")
    )
    mentions += make_mentions("abcdefg", "07:00", "Short") + make_mentions(
        "abcc", "10:00", "Short"
    )
    expect(
        "entity_bursts",
        "entity string, window_start timestamp, articles long, baseline double, burst_score double",
        [
            ("Equal", at("07:00"), 6, 1 / 3, (17 / 3) / sqrt(4 / 3)),
            ("Equal", at("10:00"), 3, 1.0, sqrt(2)),
            ("Short", at("07:00"), 7, 0.0, 7.0),
        ],
        mentions=mentions,
    )


def test_timeline_fills_gaps_and_counts_distinct_articles(expect):
    mentions = (
        make_mentions("z", "00:29")
        + make_mentions("a", "11:00", sentiment=1.0)
        + make_mentions("ab", "12:00", sentiment=None)
    )
    empty_rows = [
        (at("00:30") + timedelta(minutes=30 * step), 0, 0, None, None)
        for step in range(21)
    ]
    filled_rows = [
        (at("11:00"), 1, 1, 1.0, 1.0),
        (at("11:30"), 0, 1, None, 1.0),
        (at("12:00"), 2, 2, 0.0, 0.0),
    ]
    expect(
        "entity_timeline",
        "region string, entity string, window_start timestamp, articles long, articles_so_far long, "
        "avg_sentiment double, last_sentiment double",
        [("peru", "Lima", *row) for row in empty_rows + filled_rows],
        mentions=mentions,
    )


def test_spread_breaks_ties_by_region_and_url(expect):
    mentions = (
        make_mentions("cb")
        + make_mentions("a", "10:01")
        + make_mentions("d", region="chile")
    )
    mentions += make_mentions("e", "10:01:30", region="brazil") + make_mentions(
        "f", entity="Local"
    )
    mentions += make_mentions("g", None, "Local", "chile")
    expect(
        "entity_spread",
        "entity string, region string, first_time timestamp, first_url string, place int, origin string, "
        "lag_seconds long",
        [
            ("Lima", "chile", at("10:00"), "d", 1, "chile", 0),
            ("Lima", "peru", at("10:00"), "b", 2, "chile", 0),
            ("Lima", "brazil", at("10:01:30"), "e", 3, "chile", 90),
        ],
        mentions=mentions,
    )


def test_coverage_totals_compute_distinct_counts_at_each_grain(expect):
    mentions = make_mentions("aa", "10:59:59", sentiment=1.0) + make_mentions(
        "a", "11:00", "Cusco", sentiment=-0.5
    )
    mentions += make_mentions(
        "b", "10:00", region="chile", sentiment=None
    ) + make_mentions("c", None)
    expect(
        "coverage_totals",
        "grain string, region string, hour_start timestamp, mention_count long, articles long, entities long, "
        "avg_sentiment double",
        [
            ("region_hour", "peru", at("10:00"), 2, 1, 1, 1.0),
            ("region_hour", "peru", at("11:00"), 1, 1, 1, -0.5),
            ("region_hour", "chile", at("10:00"), 1, 1, 1, 0.0),
            ("region", "peru", None, 3, 1, 2, 0.5),
            ("region", "chile", None, 1, 1, 1, 0.0),
            ("hour", None, at("10:00"), 3, 2, 1, 0.5),
            ("hour", None, at("11:00"), 1, 1, 1, -0.5),
            ("all", None, None, 4, 2, 2, 0.25),
        ],
        mentions=mentions,
    )


def test_swing_threshold_is_inclusive_and_low_volume_windows_are_skipped(expect):
    windows = [
        ("ab", "06:00", 0.35),
        ("a", "07:00", -1.0),
        ("ab", "08:00", 0.1),
        ("ab", "08:30", 0.349),
    ]
    expect(
        "sentiment_swings",
        "region string, entity string, window_start timestamp, articles long, avg_sentiment double, "
        "previous_start timestamp, previous_sentiment double, swing double",
        [("peru", "Lima", at("08:00"), 2, 0.1, at("06:00"), 0.35, -0.25)],
        mentions=[
            row
            for urls, start, score in windows
            for row in make_mentions(urls, start, sentiment=score)
        ],
    )


def test_polarization_treats_floating_point_error_as_neutral(expect):
    scores = [("a", 0.1), ("a", 0.2), ("a", -0.3), ("b", 1.0), ("c", 1.0), ("d", -1.0)]
    expect(
        "entity_polarization",
        "region string, entity string, articles long, favourable long, neutral long, unfavourable long, "
        "median_sentiment double, spread double",
        [("peru", "Lima", 4, 2, 1, 1, 0.5, sqrt(0.75 - 0.25**2))],
        mentions=[mention(url, None, sentiment=score) for url, score in scores]
        + make_mentions("aa", entity="Once"),
    )


def test_cross_country_sentiment_weights_other_countries_equally(expect):
    mentions = make_mentions("abc", sentiment=1.0) + make_mentions(
        "a", region="chile", sentiment=None
    )
    mentions += make_mentions("d", region="brazil", sentiment=-0.5) + make_mentions(
        "a", entity="Local"
    )
    expect(
        "cross_country_sentiment",
        "entity string, region string, articles long, avg_sentiment double, other_regions long, "
        "others_sentiment double, gap double",
        [
            ("Lima", "peru", 3, 1.0, 2, -0.25, 1.25),
            ("Lima", "chile", 1, 0.0, 2, 0.25, -0.25),
            ("Lima", "brazil", 1, -0.5, 2, 0.5, -1.0),
        ],
        mentions=mentions,
    )


def test_slant_requires_two_articles_from_outlet_and_two_from_others(expect):
    mentions = make_mentions(
        ["http://A.org:80/1", "https://a.org?2"], sentiment=1.0
    ) + make_mentions(["a.org/3"], sentiment=-1.0)
    mentions += make_mentions(["http://b.org#1", "http://c.org"], sentiment=0.25)
    mentions += make_mentions(
        ["http://a.org/1", "http://a.org/2", "http://b.org/1"], entity="Thin"
    )
    expect(
        "outlet_slant",
        "outlet string, entity string, articles long, other_articles long, avg_sentiment double, "
        "others_sentiment double, slant double",
        [("a.org", "Lima", 2, 2, 1.0, 0.25, 0.75)],
        mentions=mentions,
    )


def test_entity_is_not_distinctive_when_count_equals_expected(expect):
    mentions = (
        make_mentions("a", entity="B")
        + make_mentions("a", entity="A")
        + make_mentions("a", entity="Even")
    )
    mentions += make_mentions("abb", None, "C", "chile") + make_mentions(
        "a", None, "Even", "chile"
    )
    expect(
        "distinctive_entities",
        "region string, entity string, place int, articles long, expected double, score double",
        [
            ("peru", "A", 1, 1, 0.5, sqrt(0.5)),
            ("peru", "B", 2, 1, 0.5, sqrt(0.5)),
            ("chile", "C", 1, 2, 1.0, 1.0),
        ],
        mentions=mentions,
    )


def test_agenda_similarity_includes_pairs_with_no_shared_entities(expect):
    mentions = (
        make_mentions("abcc")
        + make_mentions("abcd", entity="Cusco")
        + make_mentions("a", region="chile")
    )
    expect(
        "country_agenda_similarity",
        "region_a string, region_b string, shared_entities long, jaccard double, cosine double",
        [
            ("chile", "peru", 1, 0.5, 0.6),
            ("", "chile", 0, 0.0, 0.0),
            ("", "peru", 0, 0.0, 0.0),
        ],
        mentions=mentions + make_mentions("a", None, "Nowhere", ""),
    )


CRAWLED_DOCUMENTS = [
    make_document(1, links=[("", "a")], raw_category="old", title=("Lima",)),
    make_document(
        2,
        links=[("", "a")],
        raw_category=" Sports\t",
        title=("LIMA",),
        summary=("Lima",),
    ),
    make_document(
        3, links=[("", "b"), ("", "c")], raw_category="sports", title=("Limassol",)
    ),
    make_document(4, links=[("", "d")]),
]


def test_categories_use_latest_crawl_of_first_link(expect):
    expect(
        "category_entity_report",
        "category string, entity string, articles long, avg_sentiment double",
        [("sports", "Lima", 2, 0.25), ("", "Lima", 2, 0.5)],
        mentions=make_mentions("aacd") + make_mentions("b", sentiment=None),
        feed_documents=CRAWLED_DOCUMENTS,
    )


def test_prominence_matches_literal_substrings_and_counts_only_crawled_articles(expect):
    expect(
        "headline_prominence",
        "entity string, articles long, in_title long, in_summary long, title_share double",
        [("Lima", 3, 1, 1, 1 / 3)],
        mentions=make_mentions("aabcd") + make_mentions("c", entity="Uncrawled"),
        feed_documents=CRAWLED_DOCUMENTS,
    )


def test_extreme_headlines_break_near_ties_by_url(expect):
    mentions = (
        make_mentions("c", sentiment=0.1 + 0.2)
        + make_mentions("a", sentiment=0.3)
        + make_mentions("d", sentiment=-1.0)
    )
    expect(
        "entity_extreme_headlines",
        "country string, name string, best_url string, best_sentiment double, best_title string, "
        "worst_url string, worst_sentiment double, worst_title string",
        [
            ("peru", "Lima", "a", 0.3, "LIMA", "d", -1.0, None),
            ("peru", "Tie", "b", 0.5, "Limassol", "b", 0.5, "Limassol"),
        ],
        mentions=mentions
        + make_mentions("cb", entity="Tie")
        + make_mentions("aa", entity="Once"),
        feed_documents=CRAWLED_DOCUMENTS,
    )


def test_packing_audit_reports_only_round_trip_mismatches(expect):
    mentions = (
        make_mentions("aa", entity="Foo-")
        + make_mentions(["x---y"])
        + make_mentions("a", entity="A---B")
    )
    expect(
        "packed_mention_audit",
        "entity string, sentiment double, url string, entity_back string, sentiment_back double, "
        "url_intact boolean, mention_count long",
        [
            ("Foo-", 0.5, "a", "Foo", -0.5, True, 2),
            ("Lima", 0.5, "x---y", "Lima", 0.5, False, 1),
            ("A---B", 0.5, "a", "A", None, False, 1),
        ],
        mentions=mentions
        + make_mentions(["-x--"], sentiment=-0.5)
        + make_mentions("a", entity="Bar-", sentiment=None),
    )


def test_window_closes_exactly_at_watermark_delay_but_keeps_simultaneous_arrivals(
    expect,
):
    mentions = [
        make_mention_with_arrival("front", "10:45", "11:00"),
        make_mention_with_arrival("together", "08:00", "11:00"),
    ]
    expect(
        "lateness_tradeoff",
        "region string, delay_minutes int, mention_count long, lost long, lost_share double",
        [
            ("peru", delay, 4, 2 * (delay <= 15), 0.5 * (delay <= 15))
            for delay in (0, 5, 15, 30, 60, 120)
        ],
        mentions=mentions
        + [make_mention_with_arrival("late", "10:29", "11:00:01")] * 2,
    )


def test_future_date_check_is_strict_and_ties_do_not_advance_max_event_time(expect):
    mentions = [
        make_mention_with_arrival("on time", "10:00", "10:00"),
        make_mention_with_arrival("a", "10:10", "10:00:59.5"),
    ]
    expect(
        "future_dated_articles",
        "url string, region string, event_time timestamp, first_arrival timestamp, ahead_seconds double, "
        "mention_count long, moved_front boolean",
        [
            ("a", "peru", at("10:10"), at("10:00:59.5"), 540.5, 2, True),
            ("b", "chile", at("10:10"), at("10:02"), 480.0, 1, False),
        ],
        mentions=[
            *mentions,
            make_mention_with_arrival("a", "10:10", "10:30"),
            make_mention_with_arrival("b", "10:10", "10:02", "chile"),
        ],
    )


def test_top_entities_are_limited_to_fifty_with_ties_broken_by_name(expect):
    mentions = [mention("a", "10:00", f"N{n:02d}") for n in range(50)]
    expect(
        "top_entities",
        "country string, name string, place int, value long, avg_sentiment double, article_share double",
        [
            ("peru", "Z", 1, 2, 0.5, 1.0),
            *(("peru", f"N{n:02d}", n + 2, 1, 0.5, 0.5) for n in range(49)),
        ],
        mentions=mentions
        + make_mentions("ab", "09:30", "Z")
        + make_mentions("c", "09:29:59", "Z"),
    )


def test_spelling_variants_are_merged_with_ties_broken_by_code_point(expect):
    mentions = make_mentions("a", entity="São-Paulo", sentiment=1.0) + make_mentions(
        "a", entity="SAO PAULO", sentiment=0.0
    )
    expect(
        "spelling_merged_report",
        "country string, name_key string, name string, spellings long, value long, avg_sentiment double",
        [("peru", "saopaulo", "SAO PAULO", 2, 1, 0.5), ("peru", "", "#.", 1, 1, 0.5)],
        mentions=mentions + make_mentions("b", entity="#."),
    )


def test_history_has_reports_only_for_windows_with_mentions(expect):
    mentions = make_mentions("a", "09:00", sentiment=1.0) + make_mentions(
        "ab", "09:30", sentiment=0.0
    )
    expect(
        "report_history",
        "as_of timestamp, country string, name string, value long, avg_sentiment double",
        [
            (at("09:00"), "peru", "Lima", 1, 1.0),
            (at("09:30"), "peru", "Lima", 2, 0.25),
            (at("10:30"), "chile", "Lima", 1, 0.5),
        ],
        mentions=mentions + make_mentions("c", "10:30", region="chile"),
    )


def test_retention_keeps_window_exactly_thirty_minutes_old(expect):
    mentions = (
        make_mentions("a", "10:29")
        + make_mentions("bb", "09:30")
        + make_mentions("c", "08:00")
    )
    expect(
        "country_retention",
        "region string, latest_window timestamp, own_latest_window timestamp, kept_windows long, "
        "evicted_windows long, kept_mentions long, evicted_mentions long, active boolean",
        [
            ("peru", at("10:00"), at("10:00"), 2, 1, 3, 1, True),
            ("chile", at("10:00"), at("09:00"), 0, 1, 0, 1, False),
        ],
        mentions=mentions
        + make_mentions("d", "09:29:59", region="chile")
        + make_mentions("e", None, region="brazil"),
    )


def test_feed_health_groups_nulls_and_interpolates_median_delay(expect):
    documents = [
        make_document(
            1,
            links=[("", "http://A.org/1")],
            time_stamp=at("09:59:50.900"),
            title=(" ",),
        ),
        make_document(
            2,
            links=[(None, "http://a.org/1")],
            time_stamp=at("10:00:03"),
            title=("",),
            raw_category="c",
        ),
        make_document(3, links=None, feed_region=None, time_stamp=None),
    ]
    expect(
        "feed_health",
        "feed_region string, outlet string, documents long, valid long, no_title long, no_summary long, "
        "no_category long, distinct_urls long, median_delay double",
        [
            ("brazil", "a.org", 2, 1, 1, 2, 1, 2, 3.5),
            (None, None, 1, 0, 1, 1, 1, 0, None),
        ],
        feed_documents=documents,
    )


def test_bookmark_gaps_have_exclusive_bounds_and_deduplicate_overlaps(expect):
    runs = [
        (object_id(4), object_id(1)),
        (object_id(5), object_id(2)),
        (object_id(9), None),
    ]
    expect(
        "bookmark_gap_documents",
        "object_id string, bookmark_id string, stored_at timestamp, publishable boolean",
        [
            (object_id(n), object_id(bookmark), at("10:00"), n != 3)
            for n, bookmark in [(2, 4), (3, 4), (4, 5)]
        ],
        feed_documents=[
            make_document(n, feed_region=None if n == 3 else "peru") for n in range(8)
        ],
        feed_bookmarks=[(*run, at("11:00")) for run in runs],
    )


def test_gazetteer_lookup_ignores_case_but_not_accents(expect):
    mentions = (
        make_mentions("abc", entity="LIMA")
        + make_mentions("cb", None, "Limá")
        + make_mentions("a", "09:00", "Limá", "chile")
    )
    expect(
        "unlisted_entities",
        "entity string, articles long, regions long, first_time timestamp, last_time timestamp, example_url string",
        [("Limá", 3, 2, at("09:00"), at("09:00"), "a")],
        mentions=mentions + make_mentions("aab", entity="Rare"),
        gazetteer=[(1, "Lima", "es", None, None), (2, "Lima", None, None, None)],
    )


def test_related_entities_break_ties_by_shared_articles(expect):
    urls_by_entity = {"X": "abcdef", "A": "ab", "B": "cdeghi", "Once": "ff"}
    expect(
        "related_entities",
        "entity string, related string, place int, shared long, similarity double",
        [
            ("X", "B", 1, 3, 1 / 3),
            ("X", "A", 2, 2, 1 / 3),
            ("A", "X", 1, 2, 1 / 3),
            ("B", "X", 1, 3, 1 / 3),
        ],
        mentions=[
            row
            for entity, urls in urls_by_entity.items()
            for row in make_mentions(urls, entity=entity)
        ],
    )


def test_sliding_window_closes_exactly_fifteen_minutes_after_window_end(expect):
    expect(
        "stream_sliding_report",
        "window_start timestamp, window_end timestamp, country string, name string, value long, avg_sentiment double",
        [
            (at("09:15"), at("10:15"), "peru", "Lima", 1, 0.5),
            (at("09:30"), at("10:30"), "peru", "Lima", 2, 0.25),
        ],
        mentions=make_mentions("aa", "10:00")
        + make_mentions("b", "10:15", sentiment=None)
        + make_mentions("c", "10:45"),
    )


def test_document_entities_can_span_line_breaks_and_start_mid_word(expect):
    texts = [
        (3, "Ana\nLima, Ana Lima", "en"),
        (2, "Ana Lima", "en"),
        (1, "Ana\r\niPod", None),
        (4, None, "en"),
    ]
    expect(
        "document_entity_index",
        "lang string, entity string, occurrences long, document_count long, first_doc_id long",
        [("en", "Ana Lima", 3, 2, 2), (None, "Ana", 1, 1, 1), (None, "Pod", 1, 1, 1)],
        documents=[(*row, None, None) for row in texts],
    )


SPANS = [
    (" U.S.\t", 9),
    ("U.S.", 2),
    ("U.S.", 2),
    ("U.S.", None),
    (" ", 1),
    (None, 1),
    ("-.", 1),
    ("EL", 1),
]
ANNOTATED_ARTICLES = [
    (1, "peru", "u", None, None, SPANS),
    (2, "brazil", "u", None, [], [("EL", 0), ("é", 3)]),
]


def test_first_failed_check_determines_span_verdict(expect):
    verdicts = [("U.S.", start, "kept") for start in (9, 2, 2, None)]
    verdicts += [
        ("", 1, "blank"),
        (None, 1, "blank"),
        ("-.", 1, "not_alphabetic"),
        ("EL", 1, "stop_word"),
    ]
    expect(
        "screen_entity_spans",
        "article_id long, span_no int, entity string, start_offset int, verdict string",
        [(1, span_no, *row) for span_no, row in enumerate(verdicts)]
        + [(2, 0, "EL", 0, "kept"), (2, 1, "é", 3, "not_alphabetic")],
        model_annotations=ANNOTATED_ARTICLES,
        stop_words=STOP_WORDS,
    )


def test_positions_are_sorted_and_keep_duplicates(expect):
    expect(
        "entity_positions",
        "article_id long, entity string, occurrences int, positions array<int>",
        [(1, "U.S.", 3, [2, 2, 9]), (2, "EL", 1, [0])],
        model_annotations=ANNOTATED_ARTICLES,
        stop_words=STOP_WORDS,
    )


def test_same_language_matches_are_subset_of_shared_lexicon_matches(expect):
    documents = [
        make_document(1, feed_region=None, links=[("GOOD good, plain malo", None)]),
        make_document(2, links=[("", "u")]),
    ]
    expect(
        "article_polarity_by_language",
        "object_id string, lang string, shared_hits int, shared_polarity double, own_hits int, own_polarity double",
        [(object_id(1), "es", 4, 0.25, 1, -0.5), (object_id(2), "pt", 0, 0.0, 0, 0.0)],
        feed_documents=[*documents, make_document(3, links=[])],
        polarity_lexicon=LEXICON,
    )

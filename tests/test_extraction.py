"""Tests for mention extraction using rules, the gazetteer and language models."""

import os
import sys
import uuid
from collections import defaultdict
from random import Random
from types import SimpleNamespace

import pytest
import regex
from pyspark.sql import functions as F

from newsvane import schemas
from newsvane.operators import annotations, extraction, gazetteer
from newsvane.operators.language_models import spacy_models, build_baseline_model_loader
from newsvane.operators.word_lists import with_lexicon_hits
from newsvane.plans import text as plans
from newsvane.plans.common_sql import PARSED_MESSAGES_CTE, language_sql
from newsvane.sources.word_lists import default_stop_words, starter_lexicon
from tests.awkward_tables import random_text
from tests.builders import LEXICON, STOP_WORDS, collect_rows
from tests.comparison import assert_same_rows, fetch_sql_rows

ARTICLES_SCHEMA = "article_id bigint, lang string, body string"


@pytest.fixture(scope="module")
def word_lists(frame):
    return frame(schemas.STOP_WORDS_SCHEMA, STOP_WORDS), frame(
        schemas.LEXICON_SCHEMA, LEXICON
    )


@pytest.fixture(scope="module")
def mentions_in(frame, word_lists):
    def extract(body: str) -> list[tuple]:
        article_df = frame(ARTICLES_SCHEMA, [(1, "en", body)])
        mentions_df = extraction.extract_mentions(
            article_df, *word_lists, with_offsets=True
        )
        return sorted(collect_rows(mentions_df, "start_offset", "entity", "sentiment"))

    return extract


@pytest.fixture(scope="module")
def random_articles(frame):
    rng = Random(3)
    return frame(ARTICLES_SCHEMA, [(n, "en", random_text(rng)) for n in range(150)])


def test_mentions_inherit_sentence_sentiment(mentions_in):
    body = "NASA had a good day.\nThe launch was bad and NASA was sad. G20 met in Lima."
    assert mentions_in(body) == [
        (0, "NASA", 0.75),
        (44, "NASA", -0.5),
        (69, "Lima", 0.0),
    ]


def test_mention_at_sentence_boundary_belongs_to_preceding_sentence(mentions_in):
    assert mentions_in("bad.Lima is good in Peru.Quito") == [
        (4, "Lima", -0.75),
        (20, "Peru", 0.75),
        (25, "Quito", 0.75),
    ]


def test_extracts_mentions_with_built_in_word_lists(spark, frame):
    lexicon_df = starter_lexicon(spark)
    assert lexicon_df.count() == lexicon_df.select("word").distinct().count()
    articles = [
        (1, "en", "The harvest in Iowa was excellent."),
        (2, "pt", "Uma crise atinge Recife."),
        (3, "es", "El éxito llega a Lima."),
    ]
    mentions_df = extraction.extract_mentions(
        frame(ARTICLES_SCHEMA, articles), default_stop_words(spark), lexicon_df
    )
    assert dict(collect_rows(mentions_df, "entity", "sentiment")) == {
        "Iowa": 1.0,
        "Recife": -0.5,
        "Lima": 0.5,
    }


def test_very_long_body_is_not_truncated(mentions_in):
    mentions = mentions_in(" 😀 good Lima." * 50_000)
    assert mentions == [(13 * n + 8, "Lima", 0.75) for n in range(50_000)]


def test_lexicon_join_matches_inline_lookup(random_articles, word_lists):
    def collect_hits(max_inline_words: int) -> list[tuple]:
        scored_df = with_lexicon_hits(
            random_articles, "body", word_lists[1], max_inline_words
        )
        return collect_rows(scored_df.select("article_id", F.sort_array("hits")))

    assert_same_rows(collect_hits(2), collect_hits(100))


def test_filter_articles_with_mentions_matches_find_entities(
    random_articles, word_lists
):
    expected_df = (
        extraction.find_entities(random_articles, word_lists[0])
        .select("article_id")
        .distinct()
    )
    filtered_df = extraction.filter_articles_with_mentions(
        random_articles, word_lists[0]
    )
    assert_same_rows(collect_rows(filtered_df, "article_id"), collect_rows(expected_df))


def test_gazetteer_entities_match_brute_force_scan(spark, data_dir):
    entries = defaultdict(list)
    for entity, *entry in fetch_sql_rows(
        "SELECT entity, entry_id, kind, lang FROM gazetteer", data_dir
    ):
        entries[entity].append(entry)
    lengths = sorted({len(entity) for entity in entries}, reverse=True)
    is_word_char = regex.compile(r"[\p{L}\p{Nd}]").match
    documents_sql = f"SELECT object_id, {language_sql('feed_region')}, links[1].body FROM feed_documents"

    expected = []
    for object_id, lang, body in fetch_sql_rows(documents_sql, data_dir):
        body, last_match_end = regex.sub("[\r\n]", " ", body or ""), 0
        for start in range(len(body)):
            if start < last_match_end or (start and is_word_char(body, start - 1)):
                continue
            for end in (
                start + length for length in lengths if start + length <= len(body)
            ):
                matches = [
                    entry[:2]
                    for entry in entries.get(body[start:end], [])
                    if entry[2] in (None, lang)
                ]
                if matches and not is_word_char(body, end):
                    expected.append((object_id, start, body[start:end], *min(matches)))
                    last_match_end = end
                    break
    assert expected
    assert_same_rows(collect_rows(plans.gazetteer_entities(spark, data_dir)), expected)


def test_resolves_redirect_chains_and_skips_cycles(frame):
    chain = [(n, f"Step {n}", None, None, n + 1) for n in range(70)]
    cycle = [
        (100, "Into", None, None, 101),
        (101, "A", None, None, 102),
        (102, "B", None, None, 101),
    ]
    duplicate_names = [(200, "Twin", "en", None, None), (201, "Twin", None, None, 0)]
    canonical_df = gazetteer.resolve_canonical_names(
        frame(schemas.GAZETTEER_SCHEMA, chain + cycle + duplicate_names)
    )
    assert dict(collect_rows(canonical_df)) == {
        f"Step {n}": "Step 69" for n in range(70)
    } | {"Twin": "Twin"}


def test_baseline_models_match_rule_based_extraction(random_articles, word_lists):
    stop_words_df, lexicon_df = word_lists
    annotated_df = annotations.annotate_with_model(
        random_articles, build_baseline_model_loader(lexicon_df)
    ).withColumns(
        {"region": F.lit("united states"), "url": F.lit("u"), "event_time": F.lit(None)}
    )
    rule_based_df = extraction.extract_mentions(
        random_articles, stop_words_df, lexicon_df.where("lang = 'en'")
    )
    columns = ["article_id", "entity", "sentiment"]
    assert_same_rows(
        collect_rows(annotations.align_mentions(annotated_df, stop_words_df), *columns),
        collect_rows(rule_based_df, *columns),
    )


def test_each_language_model_is_loaded_once_per_worker(frame):
    def load_model(lang: str):
        model_id = f"{lang} {os.getpid()} {uuid.uuid4()}"
        return lambda bodies: [([], [(model_id, len(body))]) for body in bodies]

    rows = [(n, ["en", "pt", "es"][n % 3], "x" * n) for n in range(120)] + [
        (-1, "en", None)
    ]
    annotated_df = annotations.annotate_with_model(
        frame(ARTICLES_SCHEMA, rows).repartition(20), load_model
    )
    results = collect_rows(annotated_df.select("article_id", "lang", F.inline("spans")))
    assert sorted(article_id for article_id, *_ in results) == list(range(120))
    assert all(
        model_id[:2] == lang and length == article_id
        for article_id, lang, model_id, length in results
    )
    model_ids = {model_id for _, _, model_id, _ in results}
    assert len(model_ids) == len({model_id.rsplit(" ", 1)[0] for model_id in model_ids})


def test_every_non_null_body_is_fully_annotated(spark, data_dir):
    annotated_df = plans.annotate_with_model(spark, data_dir).select(
        "article_id", "lang", F.array_max("sentence_scores.end_offset")
    )
    expected_sql = f"""
        WITH {PARSED_MESSAGES_CTE} SELECT msg_offset, lang, nullif(length(body), 0) FROM readable
        WHERE body IS NOT NULL
    """
    assert_same_rows(collect_rows(annotated_df), fetch_sql_rows(expected_sql, data_dir))


def test_default_annotation_avoids_map_in_arrow_and_matches_baseline_models(
    spark, data_dir
):
    annotated_df = plans.annotate_with_model(spark, data_dir)
    assert (
        "MapInArrow"
        not in annotated_df._jdf.queryExecution().optimizedPlan().toString()
    )
    loader = build_baseline_model_loader(
        spark.read.parquet(f"{data_dir}/polarity_lexicon.parquet")
    )
    assert_same_annotations(
        annotated_df, plans.annotate_with_model(spark, data_dir, loader)
    )


@pytest.mark.parametrize("max_inline_words", [0, 10])
def test_rule_based_annotation_uses_per_language_lexicon_inlined_or_joined(
    frame, max_inline_words
):
    entries = [("real", "en", 0.25), ("real", "es", -0.5), ("good", "en", 1.0)]
    lexicon_df = frame("word string, lang string, polarity double", entries)
    # Synthetic article bodies.
    bodies = [None, "", "...", "😀 Real good, good! 12. In São\nPaulo.Lima is real"] * 2
    articles_df = frame(
        ARTICLES_SCHEMA,
        [
            (n, lang, body)
            for n, body in enumerate(bodies)
            for lang in ("en", "es", "pt", None)
        ],
    )
    assert_same_annotations(
        extraction.annotate_with_rules(articles_df, lexicon_df, max_inline_words),
        annotations.annotate_with_model(
            articles_df, build_baseline_model_loader(lexicon_df)
        ),
    )


def assert_same_annotations(actual_df, expected_df):
    assert actual_df.dtypes == expected_df.dtypes
    for column in ("sentence_scores", "spans"):
        exploded_dfs = (
            df.select("article_id", "lang", F.posexplode_outer(column))
            for df in (actual_df, expected_df)
        )
        assert_same_rows(
            *(
                collect_rows(df, "article_id", "lang", "pos", "col.*")
                for df in exploded_dfs
            )
        )


def test_spacy_models_extract_sentences_and_entities(monkeypatch):
    """Replace spaCy with a stub that exposes the same attributes."""

    def parse(body: str):
        return SimpleNamespace(
            sents=[SimpleNamespace(text=body, end_char=len(body))],
            ents=[SimpleNamespace(text=body[3:], start_char=3)],
        )

    stub_models = {"small_pt": SimpleNamespace(pipe=lambda bodies: map(parse, bodies))}
    monkeypatch.setitem(
        sys.modules, "spacy", SimpleNamespace(load=stub_models.__getitem__)
    )
    model = spacy_models({"pt": "small_pt"}, polarity=lambda sentence: 0.5)("pt")
    assert model(["em São\nPaulo"]) == [([(12, 0.5)], [("São Paulo", 3)])]

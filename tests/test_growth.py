"""Scalability tests: shuffled rows stay small and task sizes stay bounded as tables grow."""

import re
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.ml.feature import HashingTF

from newsvane import schemas
from newsvane.jobs.inbox import WindowInbox
from newsvane.learning import clues, tagger
from newsvane.operators import enrichment, graph, network, rollup, skew, trends
from newsvane.sources import storage
from tests.builders import at, mention, collect_rows
from tests.comparison import assert_same_rows


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the row limits so that small inputs span multiple shards and tasks."""
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 10)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)


@pytest.fixture
def types_given_to(monkeypatch):
    """Return a helper that spies on a `network` function and records its input column types."""

    def spy_on(function_name: str) -> set[str]:
        input_types = set()
        original = getattr(network, function_name)

        def record_types(df):
            input_types.update(dtype for _, dtype in df.dtypes)
            return original(df)

        monkeypatch.setattr(network, function_name, record_types)
        return input_types

    return spy_on


@pytest.fixture
def url_shuffles(capsys):
    """Return a helper that lists the partition count of each shuffle on URL in a physical plan."""

    def get_partition_counts(df) -> list[int]:
        df.explain()
        matches = re.findall(
            r"Exchange hashpartitioning\(.*\burl#.*, (\d+)\)", capsys.readouterr().out
        )
        return list(map(int, matches))

    return get_partition_counts


@pytest.fixture
def chain(frame):
    """Build postings in which Z co-occurs with A in two articles and with B in two others."""
    entities_by_url = {"u": "AZZ", "v": "AZ", "w": "BZ", "x": "BZC"}
    mentions = [
        (url, entity)
        for url, entities in entities_by_url.items()
        for entity in entities
    ]
    return network.build_postings(frame("url string, entity string", mentions))


def test_pair_counting_uses_integer_ids(chain, types_given_to, as_if_large):
    input_types = types_given_to("_count_pairs")
    expected = [
        ("A", "Z", 1, 2, 0.5),
        ("B", "Z", 1, 2, 0.5),
        ("Z", "A", 1, 2, 0.5),
        ("Z", "B", 2, 2, 0.5),
    ]
    assert_same_rows(collect_rows(network.related_entities(chain)), expected)
    assert input_types <= {"int", "bigint"}


def test_story_components_use_integer_ids_and_are_labeled_by_min_entity(
    chain, types_given_to
):
    input_types = types_given_to("connected_components")
    assert_same_rows(
        collect_rows(network.find_story_components(chain)),
        [(entity, "A", 3, 4) for entity in "ABZ"],
    )
    assert input_types == {"bigint"}


@pytest.mark.parametrize("edges_per_shard", [4, 1000])
def test_louvain_avoids_edge_shuffles_with_and_without_hub_sharding(
    frame, monkeypatch, capsys, edges_per_shard
):
    iteration_plans, original = [], graph.materialize

    def record_plan(df):
        result = original(df)
        if "choice" in df.columns:
            df.explain()
            iteration_plans.append(capsys.readouterr().out)
        return result

    monkeypatch.setattr(graph, "materialize", record_plan)
    cliques = [list(range(5)), list(range(5, 10))]
    edges = [(*pair, 3) for clique in cliques for pair in combinations(clique, 2)] + [
        (0, 5, 1)
    ]
    symmetric_edges_df = graph.symmetrize_edges(
        frame("node int, neighbour int, weight bigint", edges)
    )
    labels = dict(
        collect_rows(graph.louvain(symmetric_edges_df, edges_per_shard=edges_per_shard))
    )
    assert (
        sorted(
            [node for node in range(10) if labels[node] == label]
            for label in set(labels.values())
        )
        == cliques
    )
    assert iteration_plans
    assert not any(
        "Exchange" in plan.partition("InMemoryTableScan")[0] for plan in iteration_plans
    )


def test_influence_runs_page_rank_on_integer_ids(chain, types_given_to):
    input_types = types_given_to("page_rank")
    hub_rank = 1 / 3
    for _ in range(20):
        hub_rank = 0.05 + 0.85 * (1 - hub_rank)
    expected = [
        ("A", 1, (1 - hub_rank) / 2),
        ("B", 1, (1 - hub_rank) / 2),
        ("Z", 2, hub_rank),
    ]
    assert_same_rows(collect_rows(network.influence(chain)), expected)
    assert input_types == {"bigint"}


def test_lift_uses_article_ids_and_counts_sharded_articles_once(
    frame, small_tasks, capsys
):
    mentions = [("live", f"E{n % 30}") for n in range(60)] + [
        ("u", "E1"),
        ("u", "E2"),
        ("v", "E3"),
        (None, "E4"),
    ]
    postings_df = network.build_postings(frame("url string, entity string", mentions))
    assert_same_rows(collect_rows(postings_df, "url", "entity"), set(mentions))
    cooccurrence_df = network.compute_cooccurrence(postings_df)
    assert collect_rows(cooccurrence_df) == [("E1", "E2", 2, 2, 2, 1.5)]
    cooccurrence_df.explain()
    assert "url#" not in capsys.readouterr().out


def test_delivery_writes_one_file_per_name_and_round_trips_on_any_storage(
    spark, frame, tmp_path, monkeypatch
):
    names = ["a.json", "../up", "50%41 +x=y:z", "_hidden", "[*]", ""]
    lines = [
        (name, line_no, text, None)
        for name in names
        for line_no, text in [(2, ""), (3, "é"), (1, "first")]
    ]
    local_inbox, remote_inbox = (
        WindowInbox(spark, str(tmp_path / store)) for store in ("mounted", "remote")
    )
    local_inbox.deliver(frame(schemas.WINDOW_LINES_SCHEMA, lines), "one")
    files = [path for path in (tmp_path / "mounted").rglob("*") if path.is_file()]
    assert [path.read_bytes() for path in files] == ["first\n\né\n".encode()] * len(
        names
    )

    monkeypatch.setattr(storage, "is_on_local_disk", lambda *_: False)
    remote_inbox.deliver(frame(schemas.WINDOW_LINES_SCHEMA, lines), "one")
    for inbox in (local_inbox, remote_inbox):
        assert_same_rows(
            collect_rows(inbox.waiting.read("one")),
            [(text, name or None) for name, _, text, _ in lines],
        )


def test_batch_feature_hashing_matches_hashing_tf(spark):
    features = [
        "",
        *("0 aé😀Ω bcdefghijk"[:length] for length in range(1, 17)),
        "ÿ" * 301,
    ]
    hashing_tf = HashingTF(numFeatures=1000)
    assert clues.hash_feature_indices(pa.array(features), 1000).tolist() == list(
        map(hashing_tf.indexOf, features)
    )


def test_names_are_tagged_without_a_shuffle(frame, capsys):
    training_rows = [
        ("we met Ana Lima today", [(7, 15)]),
        ("so Rui left", [(3, 6)]),
        ("nobody came", []),
    ] * 20
    model = tagger.NameTagger.fit(
        frame(
            "sentence string, name_spans array<struct<start_offset: int, end_offset: int>>",
            training_rows,
        )
    )
    sentences = [
        "\twe  met Ana\u00a0Lima today",
        "",
        " ",
        None,
        "so Rui left",
        "nobody came",
    ]
    names_df = model.tag(
        frame("id int, sentence string", list(enumerate(sentences))), "id"
    )
    assert sorted(collect_rows(names_df)) == [
        (0, 9, 17, "Ana\u00a0Lima"),
        (4, 3, 6, "Rui"),
    ]
    names_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_token_features_are_built_without_higher_order_functions(frame, capsys):
    tokens_df = tagger._tokenize_sentences(
        frame("sentence string", [(" U.S.\tΟΔΟΣ,2018",), (" ",), ("",)])
    )
    rows = sorted(
        collect_rows(tokens_df, "place", "start_offset", "end_offset", "clues")
    )
    assert [row[:3] for row in rows] == [
        (0, 1, 5),
        (1, 6, 10),
        (2, 10, 11),
        (3, 11, 15),
    ]
    assert (
        "|".join(rows[1][3])
        == "0 A|1 A.A. A|2 A.A. A ,|3  A.A. A , 0|4 οδος|5 u.s. A|6 A ,|7 A δος|8 A.A. A , 4"
    )
    tokens_df.explain()
    plan_nodes = [
        node for node in capsys.readouterr().out.splitlines() if "concat_ws" in node
    ]
    assert plan_nodes
    assert not any("lambdafunction" in node for node in plan_nodes)


def test_categories_join_to_all_article_shards_with_one_shuffle_per_side(
    frame, small_tasks, url_shuffles, as_if_large
):
    mentions = [
        mention("live", "10:00", f"E{n % 7}", sentiment=float(n % 2)) for n in range(98)
    ]
    mentions += [
        mention("note", "10:00", "E0", sentiment=None),
        mention("unknown", "10:00", "E0"),
    ]
    documents = [
        ("1", "Old", [("live",)]),
        ("2", " Sports", [("live",)]),
        ("3", "sports", [("note",)]),
    ]
    feed_df = frame(
        "object_id string, raw_category string, links array<struct<final_url: string>>",
        documents,
    )
    report_df = enrichment.build_category_report(
        frame(schemas.MENTIONS_SCHEMA, mentions), feed_df
    )
    # One shuffle for the mentions and one for the categories.
    assert url_shuffles(report_df) == [5, 5]
    expected = [("sports", f"E{n}", 1, 0.5) for n in range(1, 7)] + [
        ("sports", "E0", 2, 0.25),
        ("", "E0", 1, 0.5),
    ]
    assert_same_rows(collect_rows(report_df), expected)


@pytest.mark.parametrize("articles", [30, 60])
def test_report_history_partitions_scale_with_mention_count(
    frame, small_tasks, articles
):
    mentions = [
        mention(f"u{n}", time) for n in range(articles) for time in ("10:00", "10:30")
    ]
    history_df = rollup.report_history(frame(schemas.MENTIONS_SCHEMA, mentions))
    assert_same_rows(
        collect_rows(history_df),
        [(at(time), "peru", "Lima", articles, 0.5) for time in ("10:00", "10:30")],
    )
    assert history_df.rdd.getNumPartitions() == articles // 5


@pytest.mark.parametrize("articles", [30, 60])
def test_coverage_totals_partitions_scale_with_mention_count(
    frame, small_tasks, url_shuffles, articles
):
    totals_df = trends.coverage_totals(
        frame(
            schemas.MENTIONS_SCHEMA,
            [mention(f"u{n}", "10:10") for n in range(articles)],
        )
    )
    assert url_shuffles(totals_df)[0] == articles // 5
    hour = at("10:00")
    group_keys = [
        ("region_hour", "peru", hour),
        ("region", "peru", None),
        ("hour", None, hour),
        ("all", None, None),
    ]
    assert_same_rows(
        collect_rows(totals_df),
        [(*key, articles, articles, 1, 0.5) for key in group_keys],
    )

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsvane.llm import queries
from newsvane.llm.examples import balanced_sample
from newsvane.llm.language_id import LanguageIdentifier, filter_by_language_score
from newsvane.llm.linear import SparseRows, minimize
from newsvane.llm.quality import CLEAN, QualityModel, grade_documents, grade_from_labels
from newsvane.llm.tables import read_corpus_table
from tests.builders import collect_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import DOCS_SCHEMA, random_words, with_conflicting_columns

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"
RATINGS_SCHEMA = "doc_id long, grade int"

# Synthetic languages: those in the same family share all but one syllable.
SYLLABLES = {
    "es": "ra lo men ta de ción",
    "pt-BR": "ra lo men ta de ção",
    "it": "ra lo men ta de zione",
    "de": "ver sch ge en ung",
    "nl": "ver sch ge en ij",
    "ja": "の に は を た",
}


def generate_text(rng: random.Random, lang: str, words: int = 30) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(words)
    )


def test_minimize_with_and_without_l1_penalty():
    optimum = np.array([3.0, -2.0, 0.2, 0.0])
    curvature = np.array([1.0, 100.0, 1.0, 5.0])

    def quadratic_objective(x):
        return 1 + curvature @ (x - optimum) ** 2 / 2, curvature * (x - optimum)

    assert minimize(quadratic_objective, np.ones(4), tolerance=1e-12) == pytest.approx(
        optimum, abs=1e-5
    )
    assert minimize(quadratic_objective, np.ones(4), 0.5, 1e-12) == pytest.approx(
        [2.5, -1.995, 0, 0], abs=1e-5
    )


def test_balanced_sample_keeps_rare_labels_and_deduplicates(frame):
    rows = [(i, "hot") for i in range(5000)] + [(i % 10, "rare") for i in range(3000)]
    df = frame("id long, label string", rows)
    sample = collect_rows(balanced_sample(df, "id", 300), "label", "id", "weight")
    assert [weight for label, _, weight in sample if label == "rare"] == [1.0] * 10
    assert sum(
        weight for label, _, weight in sample if label == "hot"
    ) == pytest.approx(5000, rel=0.2)
    assert_same_rows(
        sample,
        collect_rows(
            balanced_sample(df.repartition(7), "id", 300), "label", "id", "weight"
        ),
    )


def test_language_id_handles_related_languages_and_edge_cases(frame):
    rng = random.Random(8)
    train_rows = [
        (1, generate_text(rng, lang), lang) for lang in [*SYLLABLES] * 40 + ["es"] * 500
    ]
    train_rows += [(None, None, "es"), (2, "123", "xx"), (3, "unlabelled", None)]
    model = LanguageIdentifier.fit(
        with_conflicting_columns(frame(LABELLED_DOCS_SCHEMA, train_rows)),
        max_training_rows=300,
    )
    assert {
        family: len(classifier.machines) for family, classifier in model.within.items()
    } == {"romance": 3, "germanic": 1, "ja": 0}

    test_rows = [
        (1, generate_text(rng, lang).upper(), lang) for lang in [*SYLLABLES] * 10
    ]
    test_rows += [
        (None, generate_text(rng, "de", 2000) + generate_text(rng, "it", 60_000), "it"),
        test_rows[0],
    ]
    undetermined_rows = [
        (2, text, "und") for text in (None, "", " \n", "12 + 3 = 15 😀")
    ]
    docs_df = with_conflicting_columns(
        frame(LABELLED_DOCS_SCHEMA, test_rows + undetermined_rows)
    )
    for lang, prediction in collect_rows(
        docs_df.select("lang", model.predict("text").alias("guess"))
    ):
        assert prediction["lang_pred"] == lang
        assert (
            prediction["score"] == 0
            if lang == "und"
            else 0.5 < prediction["score"] <= 1
        )

    unseen_lang_df = with_conflicting_columns(
        frame(LABELLED_DOCS_SCHEMA, [(3, "Это совсем другой язык", "ru")])
    )
    filtered_df = filter_by_language_score(docs_df.union(unseen_lang_df), model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(collect_rows(filtered_df, "doc_id", "text", "lang"), test_rows)


@pytest.mark.parametrize("learned", [["es"], ["es", "de"], ["es", "it", "de", "nl"]])
def test_filter_drops_unseen_languages_in_same_script_and_keeps_short_texts(
    frame, learned
):
    rng = random.Random(15)
    model = LanguageIdentifier.fit(
        frame(
            LABELLED_DOCS_SCHEMA,
            [(1, generate_text(rng, lang), lang) for lang in learned * 40],
        )
    )
    known_lang_rows = [
        (1, generate_text(rng, lang, words))
        for lang in learned
        for words in (2, 3, 5, 200)
    ]
    known_lang_rows.append((2, f"{generate_text(rng, 'es', 5)} Jyväskylä"))
    # Synthetic sentences in Finnish and Polish.
    unseen_lang_rows = [
        (
            3,
            "Kaupungin läpi virtaa leveä joki, jonka yli kulkee seitsemän vanhaa siltaa ja yksi uusi rautatie.",
        ),
        (
            4,
            "Przez miasto płynie szeroka rzeka, nad którą stoi siedem starych mostów i jedna nowa kładka.",
        ),
    ]
    assert_same_rows(
        collect_rows(
            filter_by_language_score(
                frame(DOCS_SCHEMA, known_lang_rows + unseen_lang_rows), model
            )
        ),
        known_lang_rows,
    )


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([], ("und", 0.0)),
        ([(1, "b", "fr")], ("fr", 1.0)),
        ([(1, "b", "fr"), (2, "b", "es")], ("es", 0.5)),
    ],
)
def test_language_id_with_empty_single_and_tied_labels(frame, training, expected):
    model = LanguageIdentifier.fit(frame(LABELLED_DOCS_SCHEMA, training))
    prediction = model.predict("text").alias("guess")
    assert collect_rows(
        filter_by_language_score(
            frame(DOCS_SCHEMA, [(1, "b"), (2, "3"), (3, None)]), model
        )
    ) == [(1, "b")]
    assert collect_rows(
        frame(DOCS_SCHEMA, [(1, "b")]).select(prediction), "guess.*"
    ) == [expected]
    assert frame(DOCS_SCHEMA, []).select(prediction).collect() == []


def test_language_id_held_out_accuracy(spark, sample_dir):
    result_df = queries.document_languages(spark, sample_dir)
    assert result_df.columns == ["doc_id", "held_out", "lang_pred", "score"]
    held_out_df = result_df.where("held_out").join(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        np.mean(
            [
                prediction == lang
                for prediction, lang in collect_rows(held_out_df, "lang_pred", "lang")
            ]
        )
        > 0.99
    )


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(9)
    features = rng.normal(size=(20_000, 3))
    weights = [2.0, -1.0, 0.5]
    thresholds = [-2.0, -0.5, 0.0, 3.0]
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    rows = SparseRows(
        np.tile([5, 7, 90], len(features)), features.ravel(), np.full(len(features), 3)
    )
    model = QualityModel.from_examples(
        rows, np.array([1, 2, 3, 5, 8])[ranks], np.ones(len(features))
    )
    assert model.grades.tolist() == [1, 2, 3, 5, 8]
    assert model.weights == pytest.approx(weights, abs=0.06)
    assert model.thresholds == pytest.approx(thresholds, abs=0.08)
    assert model.probabilities(rows).min() >= 0
    assert model.probabilities(rows).sum(axis=1) == pytest.approx(1)


def test_grade_documents_handles_edge_cases(frame):
    rng = random.Random(10)

    def make_text(grade: int, num_words: int = 40) -> str:
        """Generate text for the given grade, using "grumph" as a placeholder for a toxic word."""
        return ("$$$ " if grade == 1 else " ").join(
            random_words(rng, num_words, 30) + ["Grumph"] * (grade == 0)
        )

    docs_df = frame(
        DOCS_SCHEMA,
        [*((i, make_text(i % 3)) for i in range(300)), (None, "x"), (300, None)],
    )
    ratings = [
        *((i, i % 3) for i in range(300)),
        (0, 2),
        (1, None),
        (None, 0),
        (300, 1),
        (999, 7),
    ]
    model = QualityModel.fit(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(frame(RATINGS_SCHEMA, ratings)),
    )

    test_rows = [
        (0, make_text(0)),
        (1, make_text(1)),
        (2, make_text(2)),
        (3, make_text(0, 100_000)),
        (4, None),
        (None, ""),
    ]
    result = collect_rows(
        grade_documents(
            with_conflicting_columns(frame(DOCS_SCHEMA, [*test_rows, test_rows[2]])),
            model,
        )
    )
    predictions = {doc_id: values for doc_id, *values in result}
    assert len(result) == len(test_rows) + 1
    assert [round(predictions[doc_id][0]) for doc_id in range(4)] == [0, 1, 2, 0]
    assert [predictions[doc_id][2] for doc_id in range(4)] == [
        False,
        False,
        True,
        False,
    ]
    assert predictions[4] == predictions[None]
    assert grade_documents(frame(DOCS_SCHEMA, []), model).collect() == []


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (None, None, True)), ([(1, 1)], (1.0, 0.0, False))]
)
def test_quality_model_with_zero_or_one_rating(frame, ratings, expected):
    docs_df = frame(DOCS_SCHEMA, [(1, "some text")])
    assert collect_rows(
        grade_documents(
            docs_df, QualityModel.fit(docs_df, frame(RATINGS_SCHEMA, ratings))
        )
    ) == [(1, *expected)]


def test_quality_model_held_out_accuracy(spark, large_sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    ratings_df = labels_df.select(
        "doc_id", grade_from_labels(F.col("quality"), F.col("toxic")).alias("grade")
    )
    is_held_out = queries.is_held_out(folds=5)
    graded_df = grade_documents(
        docs_df.where(is_held_out),
        QualityModel.fit(docs_df, ratings_df.where(~is_held_out)),
    )
    is_correct = (F.col("kept") == (F.col("grade") == CLEAN)).cast("int")
    accuracy = dict(
        graded_df.join(ratings_df, "doc_id")
        .groupBy("grade")
        .agg(F.avg(is_correct))
        .collect()
    )
    assert accuracy[0] > 0.85 and accuracy[1] > 0.97 and accuracy[2] > 0.98


def test_grades_query_covers_every_document(spark, sample_dir):
    result = queries.quality_grades(spark, sample_dir).toArrow()
    assert result.num_rows == read_corpus_table(spark, sample_dir, "documents").count()
    assert 0.6 < result["kept"].to_numpy().mean() < 0.9

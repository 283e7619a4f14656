"""The texts and personal data in these tests are synthetic."""

import pytest

from newsvane.llm import saved_models
from newsvane.llm.language_id import LanguageIdentifier
from newsvane.llm.language_model import LanguageModel, ModelSize
from newsvane.llm.pii import PiiModel
from newsvane.llm.quality import QualityModel, grade_documents
from newsvane.llm.saved_models import load_model, save_model
from tests.builders import collect_rows

RATED_DOCS_SCHEMA = "doc_id long, text string, lang string, grade int"
SAMPLES = [
    ("la canción de ana@example.org", "es", 2),
    ("a canção do mar", "pt", 1),
    ("die Zeitung $$$", "de", 0),
]
SMALL_MODEL_SIZE = ModelSize(target_words=4, context_words=3, width=5, head_words=15)

FIT_AND_APPLY = {
    "languages": (
        LanguageIdentifier.fit,
        lambda model, df: df.select("doc_id", model.predict("text")),
    ),
    "quality": (
        lambda df: QualityModel.fit(df, df),
        lambda model, df: grade_documents(df, model),
    ),
    "personal_data": (
        PiiModel.fit,
        lambda model, df: df.select("doc_id", model.spans("text").alias("spans")),
    ),
    "language_model": (
        lambda df: LanguageModel.fit(df, size=SMALL_MODEL_SIZE),
        LanguageModel.score,
    ),
}


@pytest.mark.parametrize("name", FIT_AND_APPLY)
def test_save_load_round_trip_preserves_predictions(spark, frame, tmp_path, name):
    fit, apply = FIT_AND_APPLY[name]
    docs_df = frame(
        RATED_DOCS_SCHEMA,
        [
            (doc_id, f"{text} n{doc_id}", *labels)
            for doc_id, (text, *labels) in enumerate(SAMPLES * 8)
        ],
    )
    model = fit(docs_df)
    save_model(spark, model, str(tmp_path))
    loaded_model = load_model(spark, str(tmp_path))
    assert sorted(apply(loaded_model, docs_df).collect()) == sorted(
        apply(model, docs_df).collect()
    )


def test_loads_empty_model_and_rejects_overwrite_and_version_mismatch(
    spark, frame, tmp_path, monkeypatch
):
    model = LanguageIdentifier.fit(frame(RATED_DOCS_SCHEMA, []))
    save_model(spark, model, str(tmp_path))
    prediction = load_model(spark, str(tmp_path)).predict("text").alias("guess")
    assert collect_rows(
        frame(RATED_DOCS_SCHEMA, [(1, "word", None, None)]).select(prediction),
        "guess.*",
    ) == [("und", 0.0)]

    with pytest.raises(Exception, match="already exists"):
        save_model(spark, model, str(tmp_path))
    monkeypatch.setattr(saved_models, "FORMAT_VERSION", 0)
    with pytest.raises(ValueError, match="format version"):
        load_model(spark, str(tmp_path))

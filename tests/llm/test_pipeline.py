"""The texts and personal data in these tests are synthetic."""

import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from newsvane.llm.queries import WORD_TOKENIZER_FILE
from newsvane.llm.tables import TABLE_SCHEMAS
from newsvane.session import materialize_to_parquet
from tests.builders import make_arrow_table, collect_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import random_words, with_conflicting_columns

QUESTION = "Which river runs through the old town, and how many bridges cross it?"


def write_tables(data_dir: Path, texts: list[tuple]) -> str:
    docs = [
        (doc_id, text, "en" if doc_id != 8 else None, None, None)
        for doc_id, text in texts
    ]
    for name, rows in (("documents", docs), ("benchmark", [(1, QUESTION)])):
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_produces_expected_rows_and_preserves_columns(spark, tmp_path):
    long_text = " ".join(random_words(random.Random(14), 80_000))
    texts = [
        (1, None),
        (2, ""),
        (3, "1 + 1"),
        (4, long_text),
        (4, long_text),
        (5, f"{long_text} end"),
        (6, f"Quiz: {QUESTION}"),
    ]
    texts += [
        (7, "mail me at ann@example.org now"),
        (8, "an unlabelled text"),
        (None, "a text without an id"),
    ]
    data_dir = write_tables(tmp_path, texts)
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    columns = docs_df.columns

    expected_ids_by_stage = [
        [4, 4, 5, 6, 7, 8, None],
        [4, 6, 7, 8, None],
        *[[4, 7, 8, None]] * 3,
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage, strict=True
    ):
        docs_df = materialize_to_parquet(stage(spark, docs_df, data_dir), name)
        assert docs_df.columns == columns
        assert_same_rows(collect_rows(docs_df, "doc_id"), zip(expected_ids))

    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE))
    )
    for row in docs_df.collect():
        assert row.text == (dict(texts) | {7: "mail me at [EMAIL] now"})[row.doc_id]
        assert (
            row.token_ids
            == reference_tokenizer.encode(row.text, add_special_tokens=False).ids
        )
        assert (
            row.decoded_sha256
            == sha256(reference_tokenizer.decode(row.token_ids).encode()).hexdigest()
        )
        assert (row.n_chars, row.n_tokens) == (
            len(row.text) if row.doc_id == 7 else None,
            len(row.token_ids),
        )


@pytest.mark.parametrize(("place", "survivors"), list(enumerate([3, 2, 5, 5, 5])))
def test_each_stage_handles_nulls_and_duplicates_in_isolation(
    spark, frame, tmp_path, place, survivors
):
    rows = [
        (None,) * 5,
        (1, "", "en", "s", 0),
        *[(2, "a text", None, None, 6)] * 2,
        (None, "a text", None, "", 6),
    ]
    docs_df = with_conflicting_columns(frame(TABLE_SCHEMAS["documents"], rows))
    result = collect_rows(
        corpus_pipeline.STAGES[place][1](spark, docs_df, write_tables(tmp_path, []))
    )
    assert len(result) == survivors
    assert {row[:5] for row in result} <= set(rows)


@pytest.mark.parametrize(
    ("texts", "expected"), [([], []), ([(2, "same text"), (1, "Same text")], [(1, 2)])]
)
def test_pipeline_runs_end_to_end(spark, tmp_path, texts, expected):
    assert (
        collect_rows(
            corpus_pipeline.run(spark, write_tables(tmp_path, texts)),
            "doc_id",
            "n_tokens",
        )
        == expected
    )

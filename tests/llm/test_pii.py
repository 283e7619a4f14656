"""All names, addresses and numbers in these tests are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from newsvane.llm import queries
from newsvane.llm.pii import PiiModel, estimate_reliabilities, redact_personal_data
from newsvane.llm.pii_labelers import LABELERS
from tests.builders import make_arrow_table, collect_rows
from tests.llm.corpus import DOCS_SCHEMA, read_table_rows, with_conflicting_columns


def extract_digits(span: str) -> list[int]:
    return [int(char) for char in span if char in "0123456789"]


def passes_luhn(span: str) -> bool:
    return (
        sum(
            sum(divmod(digit << pos % 2, 10))
            for pos, digit in enumerate(extract_digits(span)[::-1])
        )
        % 10
        == 0
    )


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda span: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda span: max(map(int, span.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda span: 13 <= len(extract_digits(span)) <= 19 and passes_luhn(span),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda span: 9 <= len(extract_digits(span)) <= 15,
    ),
}


def find_base_spans(text: str | None) -> list[list[str]]:
    return [
        [
            f"{pii_type}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for pii_type, (pattern, is_valid) in BASE_RULES.items()
    ]


def assert_base_spans(result: list[tuple], docs: list[tuple]) -> None:
    expected = {doc_id: find_base_spans(text) for doc_id, text in docs}
    assert len(result) == len(docs)
    for doc_id, *counts, digest, spans in result:
        expected_spans = sum(expected[doc_id], [])
        assert counts == [len(type_spans) for type_spans in expected[doc_id]]
        assert digest == sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in set(expected_spans)
        ] == expected_spans


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(6)
    parts = [
        "a@b.c",
        "_x@y.zz",
        "@",
        ".",
        " ",
        "-",
        "+",
        "é😀",
        "\n",
        "1.2.3.4",
        "256",
        "0001",
        "9" * 12,
        "a",
    ]
    parts += [
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "4222222222222",
        "+1 (555) 010-9999",
        "+49 30",
        "(",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(1500)),
    ]
    docs = [
        *enumerate(texts),
        (None, "a@b.c"),
        (2, texts[2]),
        (-1, "é 10.0.0.1 and x@y.org, " * 300),
    ]
    pq.write_table(make_arrow_table(DOCS_SCHEMA, docs), tmp_path / "documents.parquet")
    assert_base_spans(collect_rows(queries.personal_data(spark, str(tmp_path))), docs)


def test_personal_data_query_uses_no_python_udfs(spark, sample_dir):
    result = queries.personal_data(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|RDD",
        result._jdf.queryExecution().executedPlan().toString(),
    )
    assert_base_spans(
        collect_rows(result), read_table_rows(sample_dir, "documents", "doc_id", "text")
    )


def test_expectation_maximisation_recovers_reliabilities():
    rng = np.random.default_rng(7)
    true_labels = rng.choice([-1, 1], (50_000, 1))
    accuracies = np.array([0.95, 0.8, 0.7, 0.6])
    weak_labels = np.where(
        rng.random((50_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 4)) < 0.7)
    votes, counts = np.unique(
        np.insert(weak_labels, LABELERS.index("rule"), 0, axis=1),
        axis=0,
        return_counts=True,
    )
    reliabilities, labels = estimate_reliabilities(
        np.zeros(len(votes), int), votes, counts
    )
    assert reliabilities[0, 1:] == pytest.approx(accuracies, abs=0.02)
    assert labels[votes.tolist().index([0, 1, 0, -1, -1])] > 0.5


def test_redacts_learned_spans_without_false_positives(frame):
    expected_redactions = {
        "Dear Maria Silva, write to ms@example.org.": "Dear [NAME], write to [EMAIL].",
        "😀 ask Dr. Qel Vorn, or call 5550109999": "😀 ask Dr. [NAME], or call [PHONE]",
        "she lives at 12 Elm Grove Road; born 1984-03-02": "she lives at [ADDRESS]; born [BIRTH_DATE]",
        "use (555) 010-9999 or +1 (555) 010-9999": "use [PHONE] or [PHONE]",
        "ssn 123-45-6789, ann [at] example [dot] com": "ssn [NATIONAL_ID], [EMAIL]",
        "from 2001:db8::8a2e:370 and 203.0.113.9": "from [IP] and [IP]",
        "4111111111111111@example.com paid": "[CARD] paid",
        "so said nurse Oz Brak today": "so said nurse [NAME] today",
        "x@y.org é " * 3000: "[EMAIL] é " * 3000,
    }
    unchanged = [
        None,
        "",
        "order 123-45-6789 of 2020-01-31, version 555.010.9999 at 12:30:45",
        "123456789",
    ]
    unchanged += [
        "the John Smith Foundation in New Town",
        "4111111111111112",
        "a" * 200_000 + "@",
        "1 " * 100_000,
    ]
    extra_train_texts = [
        "we saw nurse Anna Weber",
        "ask nurse Ana Lee",
        "near Cold Harbour",
        "in Blue Hills",
    ] * 20
    extra_train_texts += ["+15550109999"] * 50
    texts = [*expected_redactions, *unchanged, *extra_train_texts]
    docs_df = with_conflicting_columns(frame(DOCS_SCHEMA, enumerate(texts)))

    result = redact_personal_data(docs_df, PiiModel.fit(docs_df))

    assert result.dtypes == docs_df.dtypes
    redacted = [text for _, text in sorted(collect_rows(result, "doc_id", "text"))]
    assert len(redacted) == len(texts)
    assert redacted[: -len(extra_train_texts)] == [
        *expected_redactions.values(),
        *unchanged,
    ]


def test_model_fitted_on_empty_table_redacts_base_spans(frame):
    model = PiiModel.fit(frame(DOCS_SCHEMA, []))
    assert redact_personal_data(frame(DOCS_SCHEMA, []), model).collect() == []
    assert collect_rows(
        redact_personal_data(frame(DOCS_SCHEMA, [(1, "Anna Weber, a@b.c")]), model)
    ) == [(1, "Anna Weber, [EMAIL]")]

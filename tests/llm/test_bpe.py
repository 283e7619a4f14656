import json
import os
import random
from hashlib import sha256
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from newsvane.llm import queries
from newsvane.llm.bpe import BpeTokenizer
from tests.builders import collect_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import DOCS_SCHEMA, read_table_rows, with_conflicting_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "It's 2024: don't   STOP, we'll see...",
    "It's 2024: don't   STOP, we'll see...",
    "ΟΔΥΣΣΕΥΣ İstanbul STRAẞE café Å",
    "no break line\x85next\x1cfile\x00nul",
    "日本語のテキスト 👩‍👩‍👧 ½ ٣",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|>",
    " word word, word\tword\nword's 's 'sword !'s ' s 1 12 a1 \u0301 e \u0301\x1f \u3000",
    "a" * 50_001,
    "!" * 999 + "ab" * 5_000,
    "many short words " * 40_000,
]


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(frame, name):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aab et'sTé1 .\n-ß中", k=rng.randrange(60)))
        for _ in range(500)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts]
    tokenizer = BpeTokenizer.from_file(get_tokenizer_path(name))
    reference = Tokenizer.from_file(str(get_tokenizer_path(name)))

    encoded_df = with_conflicting_columns(
        frame(DOCS_SCHEMA, enumerate(texts))
    ).withColumn("ids", tokenizer.encode("text"))
    result = sorted(
        collect_rows(
            encoded_df.select("doc_id", "ids", tokenizer.decode("ids").alias("decoded"))
        )
    )

    assert len(result) == len(texts)
    for (_, ids, decoded), text in zip(result, texts):
        assert ids == reference.encode(text or "", add_special_tokens=False).ids
        assert decoded == reference.decode(ids, skip_special_tokens=False)
        assert name.startswith("word") or decoded == (text or "")


def test_decode_skips_unknown_ids_and_replaces_truncated_utf8(frame):
    path = get_tokenizer_path("byte_bpe_50k.json")
    lead_byte_id = Tokenizer.from_file(str(path)).token_to_id("æ")
    ids_df = frame(
        "ids array<int>",
        [([0, 10**6, -1, None, 1],), ([lead_byte_id],), ([],), (None,)],
    )
    decoded_df = ids_df.select(BpeTokenizer.from_file(path).decode("ids").alias("text"))
    assert collect_rows(decoded_df) == [('!"',), ("�",), ("",), (None,)]


def test_empty_table(frame):
    tokenizer = queries.load_word_tokenizer()
    assert (
        frame(DOCS_SCHEMA, [])
        .select(tokenizer.decode(tokenizer.encode("text")))
        .collect()
        == []
    )


@pytest.mark.parametrize("part", ["normalizer", "pre_tokenizer", "decoder"])
def test_rejects_unsupported_components(part):
    spec = json.loads(
        get_tokenizer_path("word_bpe_49k.json").read_text(encoding="utf-8")
    )
    with pytest.raises(ValueError, match="Unsupported"):
        BpeTokenizer(spec | {part: {"type": "Metaspace"}})


def test_round_trip_query(spark, sample_dir):
    reference = Tokenizer.from_file(
        str(get_tokenizer_path(queries.WORD_TOKENIZER_FILE))
    )
    expected = []
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        texts = [
            " ".join(map(str, ids)),
            reference.decode(ids, skip_special_tokens=False),
        ]
        expected.append(
            (doc_id, len(ids), *(sha256(text.encode()).hexdigest() for text in texts))
        )
    result_df = queries.bpe_round_trip(spark, sample_dir)
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert_same_rows(collect_rows(result_df), expected)

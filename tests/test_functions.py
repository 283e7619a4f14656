"""Unit tests for column expressions, evaluated on individual values."""

from itertools import accumulate

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsvane.functions import arrays, markup, text, times
from newsvane.functions.json_text import parse_json_object
from newsvane.functions.packed import pack_mention, unpack_mention
from newsvane.functions.spelling import spelling_key
from tests.awkward_tables import MALFORMED_JSON, TEXT_FRAGMENTS
from tests.builders import at, collect_rows

texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=10, max_size=40
)


@pytest.fixture(scope="module")
def apply(frame):
    def evaluate(column_fn, values, data_type="string"):
        df = frame(f"value {data_type}", [(value,) for value in values])
        return [
            result for (result,) in collect_rows(df.select(column_fn(F.col("value"))))
        ]

    return evaluate


@pytest.fixture(scope="module")
def check(apply):
    def assert_results(column_fn, expected: dict, data_type="string"):
        assert dict(zip(expected, apply(column_fn, expected, data_type))) == expected

    return assert_results


def test_scan_returns_running_totals_across_block_boundaries(apply):
    inputs = [
        list(range(size)) for size in (0, 1, 15, 16, 17, 32, 33, 34, 64, 1000, 1001)
    ]
    totals = apply(
        lambda items: arrays.scan(items, F.lit(0), lambda acc, x: acc + x),
        inputs,
        "array<int>",
    )
    assert totals == [list(accumulate(items, initial=0)) for items in inputs]


def test_binary_search_matches_linear_search(apply):
    cases = [
        ([(n // 2 * 2, n) for n in range(size)], target)
        for size in range(18)
        for target in range(19)
    ]
    actual = apply(
        lambda case: arrays.find_lower_bound(case["items"], "key", case.low).place,
        cases,
        "struct<items: array<struct<key: int, place: int>>, low: int>",
    )
    assert actual == [
        next((n for key, n in items if key >= target), None) for items, target in cases
    ]


def test_dictionary_returns_value_or_null_for_missing_key(check):
    entries = {f"wörd{n}": n / 8 for n in range(300)}
    check(
        arrays.dictionary(entries, "double"),
        entries | {"other": None, "": None, None: None},
    )
    check(arrays.dictionary({}, "double"), {"any": None})


def test_sentences_split_after_runs_of_terminal_punctuation(check):
    expected = {
        "": [],
        "One. Two?! ": ["One.", " Two?!", " "],
        "U.S. 3.5\nmore": ["U.", "S.", " 3.", "5\nmore"],
        "...": ["..."],
    }
    check(text.sentences, expected)


@settings(max_examples=5, deadline=None, database=None)
@given(texts)
def test_name_offsets_count_code_points(apply, bodies):
    pattern = regex.compile(r"\p{Lu}\p{L}+( \p{Lu}\p{L}+)*")
    expected = [
        [
            {"text": match[0], "start_offset": match.start()}
            for match in pattern.finditer(regex.sub("[\r\n]", " ", body))
        ]
        for body in bodies
    ]
    assert apply(text.located_names, bodies) == expected


def test_regex_patterns_handle_very_long_inputs(apply):
    name = " ".join(["Ab"] * 200_000)
    padded = "a" + " " * 500_000 + "b"
    assert apply(text.names, [name]) == [[name]]
    assert apply(text.strip_space, [f"\xa0{padded}\u2003"]) == [padded]


def test_words_are_tokenized_before_lowercasing(check):
    check(text.words, {"İzmir, G20 ΟΔΟΣ": ["İzmir".lower(), "g", "οδος"]})


def test_entity_validation_accepts_only_letters_and_allowed_separators(check):
    valid = dict.fromkeys(["U.S.", "São Paulo", "#MeToo", "Foo-", "語"], True)
    invalid = dict.fromkeys(
        ["G20", "AT&T", "O'Neil", "---", "A\tB", "", "A\n", "e\u0301"], False
    )
    check(text.is_alphabetic, valid | invalid)
    check(text.is_blank, {None: True, "": True, " \t\xa0": True, " a": False})


def test_region_language_requires_exact_name_match(check):
    expected = {
        "brazil": "pt",
        "united states": "en",
        "Brazil": "es",
        "chile": "es",
        None: "es",
    }
    check(text.region_language, expected)


def test_outlet_extracts_url_host(check):
    expected = {
        "HTTP://A.Example:80/x": "a.example",
        "x://h?q=y://z": "h",
        "://": "",
        "/x": None,
    }
    check(text.outlet, expected)


def test_spelling_variants_normalize_to_same_key(check):
    expected = {
        "São-Paulo": "saopaulo",
        "SA\u0303O PAULO": "saopaulo",
        "#U.S.": "us",
        "---": "",
    }
    check(spelling_key, expected | {"Ørsted": "ørsted", "한": "\u1112\u1161\u11ab"})


def test_event_times_use_strict_utc_format(check):
    invalid = [
        "2018-02-30 10:00:00",
        "2018-08-08 23:59:60",
        "2018-08-08",
        "0000-01-01 00:00:00",
    ]
    check(
        times.parse_event_time,
        {"2018-08-08 10:05:00": at("10:05")} | dict.fromkeys(invalid),
    )
    check(
        times.format_event_time,
        {at("23:59:59.999"): "2018-08-08 23:59:59"},
        "timestamp",
    )


def test_parse_window_start_applies_utc_offset(check):
    expected = {
        "2018-08-08T07:00:00.000-03:00": at("10:00"),
        "2018-08-08T10:00:00.250Z": at("10:00:00.250"),
        "2018-08-08T10:00:00.000+25:00": None,
    }
    check(times.parse_window_start, expected)


def test_boundary_timestamp_belongs_to_later_window(check):
    expected = {
        at("10:29:59.999999"): at("10:00"),
        at("10:30"): at("10:30"),
        at("23:59:59.5", "1969-12-31"): at("23:30", "1969-12-31"),
    }
    check(times.window_start, expected, "timestamp")


def test_parse_json_object_requires_single_complete_object(check):
    valid = dict.fromkeys(["{}", ' {"region": 1, "other": [{}]}\n'], True)
    check(
        lambda value: parse_json_object(value, "region string").isNotNull(),
        valid | dict.fromkeys([*MALFORMED_JSON, None], False),
    )


def test_mention_packing_is_ambiguous_around_hyphens(apply):
    expected = {
        ("A", -0.5, "u"): ("A", -0.5, "u"),
        ("A-", 0.5, "u"): ("A", -0.5, "u"),
        ("A-", -0.5, "u"): ("A", -0.5, "u"),
        ("A---B", 0.5, "u"): ("A", None, "0.5"),
        ("A", 0.5, "http://x/a---b"): ("A", 0.5, "http://x/a"),
    }
    round_tripped = apply(
        lambda m: unpack_mention(pack_mention(m.entity, m.sentiment, m.url)),
        expected,
        "struct<entity: string, sentiment: double, url: string>",
    )
    assert [tuple(mention.values()) for mention in round_tripped] == list(
        expected.values()
    )


def test_country_title_capitalizes_first_ascii_letter(check):
    expected = {
        "united states ": "United States ",
        "guinea-bissau": "Guinea-bissau",
        "MÉXICO": "México",
        "ÉIRE (north)\t2ND": "ÉIre (North)\t2nd",
        "": "",
    }
    check(markup.country_title, expected)


def test_parse_json_object_rejects_forged_end_of_input_sentinel(check):
    # Synthetic injection payloads that try to break out of the JSON wrapper around a message.
    payloads = [
        f'{{"region": "peru"}}, {{"_end_of_input": "{sentinel}"}}] junk'
        for sentinel in ("", "0" * 32)
    ]
    check(
        lambda value: parse_json_object(value, "region string"), dict.fromkeys(payloads)
    )


def test_json_numbers_are_parsed_as_normalized_strings(check):
    numbers = {
        "7": "7",
        "123456789012345678901234567890": "123456789012345678901234567890",
        "1.50": "1.5",
    }
    expected = {
        f'{{"region": {literal}}}': parsed
        for literal, parsed in (numbers | {"1e3": "1000.0"}).items()
    }
    check(lambda value: parse_json_object(value, "region string").region, expected)

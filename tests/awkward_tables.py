"""Small edge-case datasets for every table. The data is synthetic and deliberately malformed."""

from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from newsvane.schemas import TABLE_SCHEMAS
from tests.builders import (
    LEXICON,
    STOP_WORDS,
    make_arrow_table,
    make_article_json,
    at,
    make_document,
    message,
    object_id,
    make_window_line,
)

REGIONS = (
    ["brazil"] * 3
    + ["united states"] * 3
    + ["são tomé", "Brazil", "canada", "ñu (sur) ", ""]
)
ENTITIES = ["Lima"] * 6 + [
    *(
        "LIMA",
        "São Paulo",
        "Sao-Paulo",
        "U.S.",
        "#Tag",
        "Foo-",
        "Foo--",
        "A---B",
        "A---0.5",
    ),
    *("---", "", "<b>&'\"", "Ｚed", "𝐙ed", "Alias", "Loop"),
]
URLS = [f"https://{host}.example/{page}" for host in "abc" for page in range(12)] + [
    *(
        "HTTP://A.Example:80/x",
        "https://a.example?q='1'&r=\"2\"",
        "https://b.example/a---b",
    ),
    *("/relative", "://", "", "-u", "https://c.example/😀", "https://c.example/ｚ"),
]
TEXT_FRAGMENTS = [
    *(
        "Lima",
        "São Paulo",
        "The",
        "El",
        "La Casa",
        "NÃO",
        "U.S.",
        "#Tag",
        "McCoy",
        "iPhone",
        "İzmir",
    ),
    *(
        "𝐙ed",
        "good",
        "GOOD",
        "bad",
        "sad",
        "plain",
        "Ótimo",
        "malo",
        "ótimo",
        "o\u0301timo",
        "3.5",
    ),
    *(" ",) * 14,
    *(
        ".",
        ". ",
        ". ",
        "?!",
        "...",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "😀",
        "-",
        '"',
        "\\",
        "7",
    ),
]
SCORES = [None, -1.0, -0.5, -0.125, 0.0, 0.0, 0.25, 0.5, 1.0, 2**-15]

MALFORMED_JSON = [
    *(
        "",
        " ",
        "null",
        "42",
        '"text"',
        "[]",
        "ping",
        "{",
        "{'region': 'peru'}",
        '{"region": NaN}',
    ),
    *('{"region": "peru",}', '{"region": "peru"} trailing', '{"region": "peru"}]'),
    *(
        '{"region": "peru"}, {"region": "peru"}',
        '[{"region": "peru"}]',
        '{"region": "peru", "url',
    ),
]
# DuckDB accepts NaN and trailing commas, although neither is valid JSON.
_MALFORMED_IN_BOTH_ENGINES = [
    text for text in MALFORMED_JSON if not text.endswith(("NaN}", ",}"))
]


def random_text(rng: Random) -> str:
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 5, 30, 60])))


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = Random(seed)
    tables = {
        "feed_documents": _make_feed_documents(rng),
        "feed_bookmarks": _make_bookmarks(),
        "news_messages": _make_messages(rng),
        "model_annotations": _make_annotations(rng),
        "mentions": _make_mentions(rng),
        "window_lines": _make_window_lines(rng),
        "saved_state": _make_saved_state(rng),
        "labeled_sentences": _make_labeled_sentences(rng),
        "stop_words": STOP_WORDS,
        "polarity_lexicon": LEXICON,
        "gazetteer": _make_gazetteer(),
        "country_styles": [
            ("brazil", "brazil.png", 500, None, None, ["#010", "#020"]),
            ("united states", None, None, 300, "#123", []),
            ("", None, 1, 2, None, None),
        ],
        "documents": [
            (
                n,
                rng.choice([None, random_text(rng)]),
                rng.choice(["en", None]),
                "web",
                0,
            )
            for n in range(40)
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )


def _random_timestamp(rng: Random):
    """Return a random timestamp, biased toward recent times and window boundaries."""
    quarter_hours = rng.choice(
        [rng.randrange(10), rng.randrange(10), rng.randrange(60)]
    )
    return at("10:00") - timedelta(
        minutes=15 * quarter_hours, seconds=rng.choice([0, 0, 1, 437])
    )


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.06 else value


def _make_feed_documents(rng: Random) -> list[tuple]:
    def make_link():
        parts = (random_text(rng), rng.choice(URLS))
        return _maybe_null(rng, tuple(_maybe_null(rng, part) for part in parts))

    def make_text_struct():
        return rng.choice([None, (None,), ("",), (" ",), (random_text(rng),)])

    return [
        make_document(
            n,
            object_id=object_id(n, _random_timestamp(rng)),
            time_stamp=_maybe_null(
                rng, _random_timestamp(rng) + timedelta(milliseconds=n % 2 * 999)
            ),
            feed_region=_maybe_null(rng, rng.choice(REGIONS)),
            raw_category=rng.choice([None, "", "world", "\xa0World\t", "SPORTS", " "]),
            title=make_text_struct(),
            summary=make_text_struct(),
            links=_maybe_null(
                rng, [make_link() for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))]
            ),
        )
        for n in range(160)
    ]


def _make_bookmarks() -> list[tuple]:
    gaps = [
        ("00:10", "04:00"),
        ("03:00", "05:00"),
        ("08:00", "08:20"),
        ("07:00", "06:00"),
    ]
    runs = [
        (object_id(0, at(end)), object_id(80, at(last_read)), at(end))
        for last_read, end in gaps
    ]
    return [*runs, (object_id(0, at("09:00")), None, at("09:00"))]


def _make_messages(rng: Random) -> list[tuple]:
    invalid_timestamps = [
        *(
            "",
            "soon",
            "2018-02-30 10:00:00",
            "2018-08-08 24:00:00",
            "2018-8-8 10:00:00",
            20180808,
        ),
        *(
            "2018-08-08T10:00:00",
            "2018-08-08 10:00:00.5",
            "2018-08-08 10:00:00\n",
            None,
        ),
    ]
    payloads = [
        make_article_json(
            body=_maybe_null(rng, random_text(rng)),
            title=rng.choice([None, "Lima", True, {"nested": 1}]),
            region=_maybe_null(rng, rng.choice(REGIONS)),
            timestamp=f"{_random_timestamp(rng):%Y-%m-%d %H:%M:%S}",
            rawCategory=rng.choice([None, "world", 7]),
            url=_maybe_null(rng, rng.choice(URLS)),
            URL="keys are case-sensitive",
        )
        for _ in range(150)
    ]
    payloads += payloads[:20] + [
        make_article_json(timestamp=timestamp) for timestamp in invalid_timestamps
    ]
    payloads += [text.encode() for text in _MALFORMED_IN_BOTH_ENGINES]
    payloads += [
        None,
        b"{}",
        b"\xff\xfe",
        make_article_json().replace(b"Lima", b"Li\xe9ma"),
    ]
    return [
        message(3 * n, payload, _random_timestamp(rng))
        for n, payload in enumerate(payloads)
    ]


def _make_annotations(rng: Random) -> list[tuple]:
    surface_forms = [
        *ENTITIES,
        None,
        " ",
        "\xa0Lima\t",
        "The",
        "El",
        "G20",
        "A\tB",
        "e\u0301",
        "語",
    ]

    def make_array(make_element):
        return _maybe_null(
            rng, [make_element() for _ in range(rng.choice([0, 1, 2, 7, 8, 20]))]
        )

    def make_offset():
        return _maybe_null(rng, rng.randrange(15))

    return [
        (
            n,
            rng.choice(REGIONS),
            _maybe_null(rng, rng.choice(URLS)),
            _maybe_null(rng, _random_timestamp(rng)),
            make_array(lambda: (make_offset(), rng.choice(SCORES))),
            make_array(lambda: (rng.choice(surface_forms), make_offset())),
        )
        for n in range(60)
    ]


def _make_mentions(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(260):
        event_time = _random_timestamp(rng)
        url = rng.choice(URLS)
        region = rng.choice(REGIONS)
        arrival_time = event_time + timedelta(
            minutes=rng.choice([-10, 0, 0, 5, 45, 300])
        )
        for entity in rng.choices([*ENTITIES, f"Rare {rng.randrange(30)}"], k=2):
            score = rng.choice(SCORES)
            rows.append(
                (entity, score, url, region, _maybe_null(rng, event_time), arrival_time)
            )
    singleton_region_rows = [
        ("Silent", 0.5, "old", "silent", at("01:00"), at("01:00")),
        ("Timeless", None, "never", "timeless", None, at("01:00")),
    ]
    return rows + rows[:40] + singleton_region_rows


def _make_window_lines(rng: Random) -> list[tuple]:
    starts = [
        "09:00:00.000Z",
        "06:00:00.000-03:00",
        "09:30:00.000Z",
        "08:59:59.999Z",
        "14:45:00.000+05:30",
    ]
    lines = []
    for _ in range(80):
        size = rng.randint(1, 4)
        lines.append(
            make_window_line(
                f"2018-08-0{rng.choice('7888')}T{rng.choice(starts)}",
                rng.choice(REGIONS),
                rng.choice(ENTITIES),
                rng.choices(["0.5", "--0.25", "-1", "1e-3", ".5", "+2.", "0"], k=size),
                rng.choices(URLS[:4], k=size),
            )
        )
    invalid_scores = [
        "NaN",
        "Infinity",
        "1e999",
        "",
        "0,5",
        " 0.5",
        "0.5d",
        "0x10",
        "---1",
        0.5,
        None,
        [],
    ]
    invalid_starts = [
        "soon",
        "2018-08-08T10:00:00Z",
        "2018-02-30T10:00:00.000Z",
        "2018-08-08T10:00:00.000",
    ]
    lines += lines[:10] + _MALFORMED_IN_BOTH_ENGINES + ["{}", '{"window": "none"}']
    lines += [
        make_window_line(scores=["0.5", score], urls=["a", "b"])
        for score in invalid_scores
    ]
    lines += [make_window_line(start) for start in [*invalid_starts, None, 5]]
    lines += [
        make_window_line(urls=urls)
        for urls in (None, "u", {}, [], ["a", "b"], [None], [1])
    ]
    lines += [
        make_window_line(region=7),
        make_window_line(entity=None),
        make_window_line(scores=[], urls=[]),
    ]
    return [
        (f"file-{n % 7}.json", n + 1, line, _random_timestamp(rng))
        for n, line in enumerate(lines)
    ]


def _make_saved_state(rng: Random) -> list[tuple]:
    return [
        (
            at(start_time),
            region,
            "Lima",
            url,
            rng.choice([-1.5, 0.0, 2.0]),
            rng.randint(2, 5),
        )
        for start_time in ("08:30", "09:00")
        for region in ("brazil", f"only at {start_time}")
        for url in URLS[:6]
    ]


def _make_labeled_sentences(rng: Random) -> list[tuple]:
    return [
        (
            n,
            rng.choice(["en", "es"]),
            rng.choice(["train", "train", "test"]),
            _maybe_null(rng, rng.choice(["Lima ", ""]) + random_text(rng)),
            rng.choice(SCORES),
            rng.choice([None, [], [(0, 4)], [(0, 4)], [(None, 2)]]),
        )
        for n in range(120)
    ]


def _make_gazetteer() -> list[tuple]:
    alias_chain = [
        (100 + step, f"Step {step}", None, None, 101 + step) for step in range(20)
    ]
    return [
        (1, "Lima", None, "place", None),
        (2, "Lima", "en", "person", 5),
        (3, "LIMA", "es", None, 1),
        (4, "U.S.", "en", "place", 999),
        (5, "São Paulo", None, "place", None),
        (6, "São", "pt", "person", None),
        (7, "Paulo Lima", None, "person", None),
        (8, "#Tag", None, "tag", 8),
        (9, "Alias", None, None, 100),
        (10, "Loop", None, None, 11),
        (11, "Loop One", None, None, 12),
        (12, "Loop Two", None, None, 11),
        (13, "𝐙ed", None, "person", 5),
        (14, "3.5", None, None, None),
        (15, " good", None, None, None),
        (16, "-", None, None, None),
        (17, "ed", None, None, None),
        (0, "São Paulo", "pt", "organization", None),
        *alias_chain,
    ]

"""SQL expressions for candidate PII spans and the weak labelers that vote on them.

Quantifiers are possessive or bounded, and a match can only start at the beginning of a run of its
characters. This keeps matching linear-time and avoids stack overflows on any input.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsvane.functions.arrays import bind, boundary_offsets

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "name", "address", "national_id", "birth_date")
LABELERS = ("rule", "format", "gazetteer", "cue", "boundary")
WORD_BUCKETS = 512
SHAPE_BUCKETS = 4

# Common given names and surnames in English, Spanish, Portuguese, French and German.
PERSON_NAMES = """
    Alice Ana Andreas Anna Antonio Barbara Carlos Carmen Charles Daniel David Elizabeth Emma
    Francisco Hans Isabelle James Jane Jean Jennifer Jessica João John José Joseph Juan Julia Laura
    Linda Luis Manuel Maria María Marie Mary Michael Michel Nathalie Patricia Paul Pedro Peter
    Pierre Richard Robert Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
    Bernard Brown Davis Dubois Fernández Fischer Garcia García González Johnson Jones López Martin
    Martínez Miller Moreau Müller Oliveira Rodríguez Santos Schmidt Schneider Silva Smith Souza
    Taylor Weber Williams Wilson
""".split()
# Words indicating that a capitalised phrase names an institution or a place.
NON_PERSON_WORDS = """
    Airport Avenue Bank City College Company Corporation County Foundation Group Hospital Inc
    Institute Lake License Ltd Museum Park River Road Saint San Santa School Street University
""".split()
STREET_WORDS = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Terrace Way".split()
EMAIL_TLDS = "com de edu es fr gov net org uk".split()
# Words that come right before a name without being part of it.
SALUTATIONS = "Contact Dear Dr Frau Hello Herr Hi Madame Miss Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()

# Context words that precede each kind of PII. Negative cues precede non-PII numbers and names.
CUES = {
    "email": "contact correo courriel e-mail email mail write",
    "ip": "address client host ip ipv6 login",
    "card": "amex card carte credit debit karte mastercard tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon telephone teléfono téléphone",
    "name": " ".join([*SALUTATIONS, "name named patient regards signed sincerely"]),
    "address": "address adresse deliver dirección live lives resides ship",
    "national_id": "passport security ssn taxpayer",
    "birth_date": "birth birthday born dob geboren nacida nacido né née",
}
NEGATIVE_CUES = (
    "build invoice isbn model order part release serial sku ticket version".split()
)

_CONTEXT_CHARS = 40
_DIGIT_PATTERN = "[0-9]"


class SpanFinder(NamedTuple):
    """A regex for candidate spans of one kind, run only on texts that match the ``needs`` prefilter.

    A base finder has a ``rule`` that accepts or rejects each match. Other finders' matches are voted
    on by the labelers, with ``typical`` formats voting positive and ``atypical`` formats negative.
    """

    kind: str
    pattern: str
    needs: str = _DIGIT_PATTERN
    rule: Callable[[Column], Column] | None = None
    typical: str | None = None
    atypical: str | None = None


def _any_word_pattern(words: list[str]) -> str:
    return rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(words)})(?![\p{{L}}\p{{N}}])"


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _is_ip_address(span: Column) -> Column:
    return F.forall(
        F.split(span, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(span: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    def is_valid(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(
            False
        )

    return bind(_extract_digits(span), is_valid)


_LOCAL_PART_PATTERN = "[A-Za-z0-9._%+-]"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
_OBFUSCATED_DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?|\.)"

SPAN_FINDERS = (
    SpanFinder(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART_PATTERN})){_LOCAL_PART_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        rule=lambda span: F.lit(True),
    ),
    SpanFinder("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", rule=_is_ip_address),
    SpanFinder("card", r"[0-9](?:[ -]?[0-9])++", rule=_is_card_number),
    SpanFinder(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        rule=lambda span: F.length(_extract_digits(span)).between(9, 15),
    ),
    SpanFinder(
        "email",
        rf"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:{_OBFUSCATED_DOT_PATTERN}[\w-]++){{1,5}}",
        needs=r"[\[(]at[\])]",
        typical=r"dot[\])]",
    ),
    SpanFinder(
        "ip",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])",
        needs=r":\p{XDigit}",
        typical=r"::|(:\w+){7}",
        atypical=r"^\w+(:\w+){1,6}$",
    ),
    SpanFinder(
        "phone",
        r"(?=[0-9(])(?<![0-9][ .-]?)(?:\([0-9]{2,4}\) ?)?[0-9](?:[ .-]?[0-9]){6,10}+(?![ .-]?[0-9])",
        typical=r"^(\(\d{2,4}\) ?\d{3,5}[ -]\d{4}|\d{3}([.-])\d{3}\2\d{4}|0\d( \d\d){4})$",
        atypical=r"^(\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d{1,3}(\.\d{1,3}){3}|\d+\.\d+|\d{4}-\d{4})$",
    ),
    SpanFinder(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_any_word_pattern(SALUTATIONS)}){_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN}){{1,3}}",
        needs=r" \p{Lu}(?<=\p{Ll} .)",
        atypical=r"(?:^| )(\S+) \1(?: |$)",
    ),
    SpanFinder(
        "address", rf"(?<![\w.,-])[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}"
    ),
    SpanFinder(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        typical=r"^[0-8]",
        atypical=r"^(000|666|9)|-00-|0000$",
    ),
    SpanFinder(
        "birth_date",
        r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        atypical=r"^(?!.*(19|20)\d\d)",
    ),
)

# Gazetteer patterns per kind, as (PII, non-PII) pairs.
_GAZETTEERS = {
    "email": (
        f"{_any_word_pattern(EMAIL_TLDS)}$",
        r"^(info|no-?reply|sales|support)\b",
    ),
    "ip": (None, r"^(0|10|127|192\.168)\.|^fe80:"),
    "card": (r"^(4|5[1-5]|3[47]|6011).{11}", None),
    "phone": (r"^\+(1|33|34|44|49|52|55)", r"^(\+1 ?)?\(?8(00|77|88)\b"),
    "name": (_any_word_pattern(PERSON_NAMES), _any_word_pattern(NON_PERSON_WORDS)),
    "address": (_any_word_pattern(STREET_WORDS), None),
}


def candidates(text: Column) -> Column:
    """Return all candidate spans in ``text``, with their ``kind`` index, ``start``, ``end`` and features.

    ``votes`` has one entry per labeler: 1 (positive), -1 (negative) or 0 (abstain). ``word`` and
    ``shape`` are buckets of the preceding word and of the span length; no labeler uses them.
    """
    prefilters = sorted({finder.needs for finder in SPAN_FINDERS})

    def run_finders(prefilter_hits: Column) -> Column:
        results = [
            _search_spans(text, finder, prefilter_hits[prefilters.index(finder.needs)])
            for finder in SPAN_FINDERS
        ]
        return F.array_compact(F.array(*results))

    finder_matches = bind(
        F.array(*[text.rlike(prefilter) for prefilter in prefilters]), run_finders
    )
    return F.flatten(F.transform(finder_matches, _describe_matches))


def _search_spans(text: Column, finder: SpanFinder, passes_prefilter: Column) -> Column:
    """Return the finder's matches and the gaps around them, or null if there are no matches."""

    def with_gaps(spans: Column) -> Column:
        finder_index = F.lit(SPAN_FINDERS.index(finder))
        gaps = F.split(text, finder.pattern)
        return F.when(
            F.size(spans) > 0,
            F.struct(
                finder_index.alias("finder"), spans.alias("spans"), gaps.alias("gaps")
            ),
        )

    return F.when(
        passes_prefilter,
        bind(F.regexp_extract_all(text, F.lit(finder.pattern), 0), with_gaps),
    )


def _describe_matches(matches: Column) -> Column:
    finder_index = matches["finder"]
    spans = matches["spans"]
    gaps = matches["gaps"]
    kind = F.lit([KINDS.index(finder.kind) for finder in SPAN_FINDERS])[finder_index]

    def build_candidate(span: Column, index: Column, ends: Column) -> Column:
        before = F.right(gaps[index], F.lit(_CONTEXT_CHARS))
        after = F.left(gaps[index + 1], F.lit(1))
        previous_word = F.lower(
            F.regexp_extract(before, r"(?<!\p{L})(\p{L}++)\P{L}*+\z", 1)
        )
        return F.struct(
            kind.alias("kind"),
            (ends[index + 1] - F.length(span)).alias("start"),
            ends[index + 1].alias("end"),
            _labeler_votes(finder_index, kind, span, before, after).alias("votes"),
            (F.crc32(previous_word) % WORD_BUCKETS).cast("int").alias("word"),
            F.least(F.length(span) / 8, F.lit(SHAPE_BUCKETS - 1))
            .cast("int")
            .alias("shape"),
        )

    end_offsets = boundary_offsets(
        F.transform(spans, lambda span, index: F.concat(gaps[index], span))
    )
    return bind(
        end_offsets,
        lambda ends: F.transform(
            spans, lambda span, index: build_candidate(span, index, ends)
        ),
    )


def _labeler_votes(
    finder_index: Column, kind: Column, span: Column, before: Column, after: Column
) -> Column:
    def build_cue_pattern(words: list[str], max_words_between: int) -> str:
        return rf"(?iu){_any_word_pattern(words)}(?:[ :#]+\p{{L}}+){{0,{max_words_between}}}[\s.,:#=]*\z"

    rule_votes = {
        i: F.when(finder.rule(span), 1).otherwise(-1)
        for i, finder in enumerate(SPAN_FINDERS)
        if finder.rule
    }
    format_votes = {
        i: _pattern_vote(span, finder.typical, finder.atypical)
        for i, finder in enumerate(SPAN_FINDERS)
        if not finder.rule
    }
    gazetteer_votes = {
        KINDS.index(name): _pattern_vote(span, *patterns)
        for name, patterns in _GAZETTEERS.items()
    }
    cue_votes = {
        KINDS.index(name): _pattern_vote(
            before,
            build_cue_pattern(words.split(), 1 if name == "name" else 2),
            build_cue_pattern(NEGATIVE_CUES, 1),
        )
        for name, words in CUES.items()
    }
    has_adjacent_word_char = F.concat(F.right(before, F.lit(1)), after).rlike(
        r"[\p{L}\p{N}_]"
    )
    return F.array(
        _case_when(finder_index, rule_votes),
        _case_when(finder_index, format_votes),
        _case_when(kind, gazetteer_votes),
        _case_when(kind, cue_votes),
        -has_adjacent_word_char.cast("int"),
    )


def _pattern_vote(text: Column, positive: str | None, negative: str | None) -> Column:
    votes = [
        F.when(text.rlike(pattern), vote)
        for pattern, vote in ((negative, -1), (positive, 1))
        if pattern
    ]
    return F.coalesce(*votes, F.lit(0))


def _case_when(selector: Column, cases: Mapping[int, Column]) -> Column:
    return F.coalesce(
        *[F.when(selector == key, value) for key, value in cases.items()], F.lit(0)
    )

"""Rule-based sentence splitting, tokenization, capitalized name extraction and entity validation.

Offsets are zero-based and measured in Unicode code points. The patterns use possessive quantifiers
to avoid backtracking and recursion on very long texts.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsvane.functions.arrays import boundary_offsets
from newsvane.settings import DEFAULT_LANGUAGE, REGION_LANGUAGES

_TERMINATED_SENTENCE_PATTERN = r"[^.!?]*+[.!?]++"
_UNTERMINATED_SENTENCE_PATTERN = r"[^.!?]++"
SENTENCE_PATTERN = f"{_TERMINATED_SENTENCE_PATTERN}|{_UNTERMINATED_SENTENCE_PATTERN}"
WORD_PATTERN = r"\p{L}++"
NAME = r"\p{Lu}\p{L}++(?:[ \r\n]\p{Lu}\p{L}++)*+"
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# Non-letter characters allowed in an entity, as in "U.S.", "Guinea-Bissau" or "#Tag".
CONNECTOR_CHARS = ".- #"

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def extract_matches(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def region_language(
    region: Column | str,
    languages: Mapping[str, str] = REGION_LANGUAGES,
    default: str = DEFAULT_LANGUAGE,
) -> Column:
    """Look up the assumed language of a region's articles, using ``default`` for unmapped regions."""
    language_map = F.create_map(
        *(F.lit(item) for pair in languages.items() for item in pair)
    )
    return F.coalesce(
        F.try_element_at(language_map.cast("map<string, string>"), region),
        F.lit(default),
    )


def flatten_newlines(text: Column | str) -> Column:
    """Replace each CR and LF with a single space, preserving offsets."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def sentences(text: Column | str) -> Column:
    """Split the text after each run of ``.``, ``!`` and ``?``, preserving every character."""
    return extract_matches(text, SENTENCE_PATTERN)


def sentence_scopes(text: Column | str) -> Column:
    """For each of the :func:`sentences`, return the text span whose names receive its score.

    A name that starts exactly at a sentence's end, as in ``"Bad.Lima"``, belongs to that sentence,
    so the span is extended to include it.
    """
    return extract_matches(
        text,
        f"{_TERMINATED_SENTENCE_PATTERN}(?:{NAME})?|{_UNTERMINATED_SENTENCE_PATTERN}",
    )


def words(text: Column | str) -> Column:
    """Extract runs of letters, then lowercase each, since lowercasing first can introduce non-letters."""
    return F.transform(extract_matches(text, WORD_PATTERN), lambda word: F.lower(word))


def names(text: Column | str) -> Column:
    """Extract each run of capitalized words, treating a line break as a space."""
    return F.transform(extract_matches(text, NAME), flatten_newlines)


def extract_matches_with_offsets(text: Column | str, pattern: str) -> Column:
    """Return each match as ``struct<text, start_offset>``. The pattern must not match the empty string."""
    # Each segment runs from the end of one match to the end of the next.
    end_offsets = F.filter(
        boundary_offsets(extract_matches(text, rf"\G(?s:.*?)(?:{pattern})")),
        lambda end: end > 0,
    )
    return F.zip_with(
        extract_matches(text, pattern),
        end_offsets,
        lambda match, end: F.struct(
            match.alias("text"), (end - F.length(match)).alias("start_offset")
        ),
    )


def located_names(text: Column | str) -> Column:
    """Return the :func:`names` as ``struct<text, start_offset>``."""
    return F.transform(
        extract_matches_with_offsets(text, NAME),
        lambda name: name.withField("text", flatten_newlines(name.text)),
    )


def strip_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def is_blank(text: Column) -> Column:
    return text.isNull() | ~text.rlike(f"[^{WHITESPACE_PATTERN}]")


def is_alphabetic(entity: Column) -> Column:
    """Check whether the entity is non-empty and all letters after removing connector characters."""
    return F.translate(entity, CONNECTOR_CHARS, "").rlike(rf"\A{WORD_PATTERN}\z")


def outlet(url: Column | str) -> Column:
    """Extract the lowercase host from a URL; return null if it has no ``://``."""
    host = F.lower(F.regexp_extract(url, r"://([^/:?#]*+)", 1))
    return F.when(F.contains(url, F.lit("://")), host)


def normalize_category(raw_category: Column | str) -> Column:
    """Trim and lowercase a news category, since case and padding vary between outlets."""
    return F.lower(strip_space(raw_category))


def parse_score(text: Column) -> Column:
    """Parse a score string; return null unless it is a finite decimal number.

    ``--`` is read as ``-``: the packed mention format doubles the sign after an entity that ends
    in a hyphen.
    """
    normalized = F.replace(text, F.lit("--"), F.lit("-"))
    score = normalized.try_cast("double")
    return F.when(
        normalized.rlike(_DECIMAL_PATTERN) & (F.abs(score) < float("inf")), score
    )

"""Titles, colours and HTML for the word clouds."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsvane.functions.text import WHITESPACE_PATTERN, extract_matches

# Replace the ampersand first to avoid double-escaping the other replacements.
_HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}

# Tooltip templates for the word-cloud page.
_TOOLTIP_HEADER = '<div class="tooltip-title">%s</div>Count: &nbsp;&nbsp;%s<br>'
_TOOLTIP_AVERAGE = "Average sentiment: &nbsp;&nbsp;%s<br>"
_TOOLTIP_LINK = '<a href="%s">Notícia %s</a> - Sentiment: %s'
LINK_SEPARATOR = "<br>"

# Maximum RGB channel value for countries without a palette.
_MAX_COLOR_CHANNEL = 160


def country_title(country: Column | str) -> Column:
    """Convert to title case. A word runs from an ASCII letter, digit or underscore to the next whitespace."""

    def capitalize(token: Column) -> Column:
        capitalized = F.concat(
            F.upper(F.left(token, F.lit(1))), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(r"\A\w"), capitalized).otherwise(token)

    return F.array_join(
        F.transform(
            extract_matches(country, rf"\w[^{WHITESPACE_PATTERN}]*+|\W++"), capitalize
        ),
        "",
    )


def word_color(name: Column, palette: Column) -> Column:
    """Pick a palette colour, or a dark fallback, by hashing ``name`` so it is stable across refreshes."""
    colors = F.array_compact(palette)
    color_index = F.pmod(F.hash(name), F.greatest(F.size(colors), F.lit(1)))
    channels = [
        F.pmod(F.hash(name, F.lit(channel)), _MAX_COLOR_CHANNEL + 1)
        for channel in "rgb"
    ]
    return F.coalesce(
        F.get(colors, color_index), _format_template("rgb(%s,%s,%s)", *channels)
    )


def escape_html(text: Column) -> Column:
    for char, escaped in _HTML_ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return text


def format_tooltip_header(name: Column, count: Column) -> Column:
    return _format_template(_TOOLTIP_HEADER, escape_html(name), count)


def format_tooltip_average(sentiment: Column) -> Column:
    return _format_template(_TOOLTIP_AVERAGE, _format_score(sentiment))


def format_tooltip_link(url: Column, link_number: Column, sentiment: Column) -> Column:
    return _format_template(
        _TOOLTIP_LINK, escape_html(url), link_number, _format_score(sentiment)
    )


def _format_score(score: Column) -> Column:
    """Cast the score so it renders with six decimal places and no scientific notation."""
    return score.cast("decimal(18, 6)")


def _format_template(template: str, *values: Column) -> Column:
    """Fill ``%s`` placeholders only. Unlike ``format_string``, this avoids parsing the template per row."""
    prefix, *literals = map(F.lit, template.split("%s"))
    parts = (
        (value.cast("string"), literal)
        for value, literal in zip(values, literals, strict=True)
    )
    return F.concat(prefix, *chain.from_iterable(parts))

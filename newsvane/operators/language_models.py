"""Model loaders for :func:`newsvane.operators.annotations.annotate_with_model`.

The loaders are closures, so Spark serializes them by value and executors do not need this package.
"""

import statistics
from collections.abc import Callable, Mapping

import regex
from pyspark.sql import DataFrame

from newsvane.functions.text import NAME, SENTENCE_PATTERN, WORD_PATTERN
from newsvane.operators.annotations import Annotation, Model, ModelLoader

# Every Python worker holds its models in memory; this many words take about half a gigabyte.
MAX_MODEL_WORDS = 2_000_000

_LINE_BREAKS_TO_SPACES = str.maketrans("\r\n", "  ")


def build_baseline_model_loader(
    lexicon: DataFrame, max_words: int = MAX_MODEL_WORDS
) -> ModelLoader:
    """Build a loader that needs no download, using capitalised names and a per-language sentiment lexicon."""
    entries = [
        tuple(row)
        for row in lexicon.select("lang", "word", "polarity").take(max_words + 1)
    ]
    if len(entries) > max_words:
        raise ValueError(
            f"A model holds at most {max_words} words; extract_mentions takes more."
        )

    def load_model(lang: str) -> Model:
        sentence_re, word_re, name_re = (
            regex.compile(pattern) for pattern in (SENTENCE_PATTERN, WORD_PATTERN, NAME)
        )
        word_scores = {
            word: score for entry_lang, word, score in entries if entry_lang == lang
        }

        def score_polarity(text: str) -> float:
            scores = [
                word_scores[word]
                for word in map(str.lower, word_re.findall(text))
                if word in word_scores
            ]
            return statistics.fmean(scores) if scores else 0.0

        def annotate(body: str) -> Annotation:
            normalized_body = body.translate(_LINE_BREAKS_TO_SPACES)
            return (
                [
                    (match.end(), score_polarity(match[0]))
                    for match in sentence_re.finditer(normalized_body)
                ],
                [
                    (match[0], match.start())
                    for match in name_re.finditer(normalized_body)
                ],
            )

        return lambda bodies: map(annotate, bodies)

    return load_model


def spacy_models(
    pipelines: Mapping[str, str], polarity: Callable[[str], float]
) -> ModelLoader:
    """Build a loader that extracts sentences and entities with each language's spaCy pipeline.

    spaCy and the pipelines must be installed on the executors. ``polarity`` scores a sentence.
    """

    def load_model(lang: str) -> Model:
        try:
            import spacy
        except ImportError as error:
            raise RuntimeError("spacy_models needs spaCy on every executor.") from error
        pipeline = spacy.load(pipelines[lang])

        def annotate(bodies: list[str]) -> list[Annotation]:
            return [
                (
                    [
                        (sentence.end_char, polarity(sentence.text))
                        for sentence in doc.sents
                    ],
                    [(span.text, span.start_char) for span in doc.ents],
                )
                for doc in pipeline.pipe(
                    body.translate(_LINE_BREAKS_TO_SPACES) for body in bodies
                )
            ]

        return annotate

    return load_model

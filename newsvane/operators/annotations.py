"""Generate annotations with caller-supplied language models, then validate and score them."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsvane.functions.arrays import bind, find_lower_bound
from newsvane.functions.text import (
    is_alphabetic,
    is_blank,
    region_language,
    strip_space,
)
from newsvane.operators.word_lists import drop_stop_words, flag_stop_words

# Per article body: (end offset, polarity) for each sentence and (surface form, start offset) for each span.
Annotation = tuple[Sequence[tuple[int, float]], Sequence[tuple[str, int]]]
Model = Callable[[list[str]], Iterable[Annotation]]
ModelLoader = Callable[[str], Model]

_MODEL_OUTPUT_SCHEMA = """
    sentence_scores array<struct<end_offset: int, polarity: double>>,
    spans array<struct<surface: string, start_offset: int>>
"""


def annotate_with_model(articles: DataFrame, loader: ModelLoader) -> DataFrame:
    """Replace ``body`` with the ``sentence_scores`` and ``spans`` predicted by the model for ``lang``.

    ``loader(lang)`` runs on the executors, at most once per Python worker and language. The model
    it returns takes a list of bodies and produces one annotation per body.
    """
    passthrough_columns = [name for name in articles.columns if name != "body"]
    annotation_schema = StructType.fromDDL(_MODEL_OUTPUT_SCHEMA)
    arrow_fields = list(to_arrow_schema(annotation_schema))
    # Each worker deserializes a broadcast once and caches it, so this dict persists across tasks.
    model_cache = articles.sparkSession.sparkContext.broadcast({})

    def annotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                if lang not in model_cache.value:
                    model_cache.value[lang] = loader(lang)
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                outputs = zip(*model_cache.value[lang](lang_batch["body"].to_pylist()))
                result = lang_batch.select(passthrough_columns)
                for field, values in zip(arrow_fields, outputs, strict=True):
                    result = result.append_column(field, pa.array(values, field.type))
                yield result

    schema = StructType(
        articles.select(*passthrough_columns).schema.fields + annotation_schema.fields
    )
    return articles.dropna(subset=["body", "lang"]).mapInArrow(annotate, schema)


def validate_spans(annotations: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Clean each candidate span and label it with a ``verdict``: ``kept`` or the rejection reason."""
    entity = F.col("entity")
    verdict = (
        F.when(is_blank(entity), "blank")
        .when(~is_alphabetic(entity), "not_alphabetic")
        .when(F.col("is_stop_word"), "stop_word")
        .otherwise("kept")
    )
    spans = _explode_spans(annotations.select("article_id", "region", "spans"))
    return flag_stop_words(spans, stop_words).select(
        "article_id", "span_no", "entity", "span.start_offset", verdict.alias("verdict")
    )


def entity_positions(annotations: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Collect each valid entity's start offsets per article. List size is bounded by the input row's spans."""
    return (
        _get_valid_spans(
            annotations.select("article_id", "region", "spans"), stop_words
        )
        .groupBy("article_id", "entity")
        .agg(
            F.count("*").cast("int").alias("occurrences"),
            F.sort_array(F.collect_list("span.start_offset")).alias("positions"),
        )
    )


def align_mentions(
    annotations: DataFrame, stop_words: DataFrame, with_offsets: bool = False
) -> DataFrame:
    """Assign each valid span the polarity of the first sentence that ends at or after its start.

    This forward as-of join is a binary search within the article's row, so it needs no shuffle.
    ``with_offsets`` adds each span's ``start_offset``.
    """
    indexed_sentences = F.transform(
        "sentence_scores",
        lambda sentence, index: F.struct(
            sentence.end_offset.alias("end_offset"),
            index.alias("place"),
            sentence.polarity.alias("polarity"),
        ),
    )
    sorted_sentences = F.sort_array(
        F.filter(indexed_sentences, lambda sentence: sentence.end_offset.isNotNull())
    )
    spans = bind(
        sorted_sentences,
        lambda sentences: F.transform(
            "spans",
            lambda span: span.withField(
                "sentence", find_lower_bound(sentences, "end_offset", span.start_offset)
            ),
        ),
    )
    articles = annotations.where(F.col("url").isNotNull()).select(
        "article_id", "url", "region", "event_time", spans.alias("spans")
    )
    return (
        _get_valid_spans(articles, stop_words)
        .where(F.col("span.sentence").isNotNull())
        .select(
            "article_id",
            "span_no",
            "entity",
            F.col("span.sentence.end_offset").alias("sentence_end"),
            F.col("span.sentence.polarity").alias("sentiment"),
            "url",
            "region",
            "event_time",
            *(["span.start_offset"] if with_offsets else []),
        )
    )


def _explode_spans(articles: DataFrame) -> DataFrame:
    # A non-outer explode would add a filter on the array, evaluating a derived array two more times.
    return (
        articles.select("*", F.posexplode_outer("spans").alias("span_no", "span"))
        .drop("spans")
        .where(F.col("span_no").isNotNull())
        .withColumns(
            {"entity": strip_space("span.surface"), "lang": region_language("region")}
        )
    )


def _get_valid_spans(articles: DataFrame, stop_words: DataFrame) -> DataFrame:
    is_valid = F.col("span.start_offset").isNotNull() & is_alphabetic(F.col("entity"))
    return drop_stop_words(_explode_spans(articles).where(is_valid), stop_words)

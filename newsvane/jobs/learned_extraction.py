"""Model-based extraction: train the models, extract mentions from topic messages and publish the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvane.functions.text import flatten_newlines
from newsvane.jobs.publish import PublishedReport
from newsvane.learning.polarity import PolarityModel
from newsvane.learning.tagger import NameTagger
from newsvane.operators.annotations import align_mentions
from newsvane.operators.articles import get_extractable_articles
from newsvane.operators.extraction import split_sentences, with_lexicon_polarity
from newsvane.operators.rollup import report_articles
from newsvane.session import materialize
from newsvane.sources import storage
from newsvane.sources.stored import SnapshotTable

LEARNED_MENTIONS_SCHEMA = """
    msg_offset bigint, start_offset int, entity string, sentiment double, lexicon_sentiment double,
    url string, region string, event_time timestamp
"""


class LearnedExtractionJob:
    """Extraction job that stores its models, ``mentions`` table and ``report`` under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.mentions = SnapshotTable(
            spark, f"{folder}/mentions", LEARNED_MENTIONS_SCHEMA
        )
        self.report = PublishedReport(spark, f"{folder}/report")
        self._spark, self._folder = spark, folder

    def run(
        self,
        sentences: DataFrame,
        messages: DataFrame,
        stop_words: DataFrame,
        lexicon: DataFrame,
    ) -> None:
        """Run all stages in order, skipping training if the folder already contains models."""
        if not storage.exists(self._spark, f"{self._folder}/models"):
            self.train(sentences)
        self.extract(messages, stop_words, lexicon)
        self.report.publish(report_articles(self.mentions.read()))

    def train(self, sentences: DataFrame) -> None:
        def fit_and_save(models_path: str) -> None:
            NameTagger.fit(sentences).save(f"{models_path}/names")
            PolarityModel.fit(sentences).save(f"{models_path}/polarity")

        storage.AtomicDirectory(self._spark, self._folder, "models", fit_and_save)

    def extract(
        self, messages: DataFrame, stop_words: DataFrame, lexicon: DataFrame
    ) -> None:
        """Overwrite the mentions. Each gets its sentence's model score and, for comparison, its lexicon score."""
        extractable = get_extractable_articles(messages, need_time=False).withColumn(
            "body", flatten_newlines("body")
        )
        projected = extractable.select(
            "msg_offset", "url", "region", "event_time", "lang", "body"
        )
        # File-backed topics have no offsets, so generate a surrogate key for each article.
        articles = materialize(
            projected.withColumn("article_id", F.monotonically_increasing_id())
        )
        sentences = materialize(
            self._scored_sentences(
                articles.select("article_id", "lang", "body"), lexicon
            )
        )
        entities = NameTagger.load(f"{self._folder}/models/names").tag_articles(
            articles, "article_id"
        )

        scores = F.collect_list(F.struct("end_offset", "polarity")).alias(
            "sentence_scores"
        )
        spans = F.collect_list(
            F.struct(F.col("entity").alias("surface"), "start_offset")
        ).alias("spans")
        annotations = (
            articles.join(sentences.groupBy("article_id").agg(scores), "article_id")
            .join(entities.groupBy("article_id").agg(spans), "article_id")
            .withColumn("article_id", F.col("msg_offset"))
        )
        mentions = align_mentions(annotations, stop_words, with_offsets=True).select(
            F.col("article_id").alias("msg_offset"),
            "start_offset",
            "entity",
            "sentiment.*",
            "url",
            "region",
            "event_time",
        )
        self.mentions.replace(mentions)

    def _scored_sentences(self, articles: DataFrame, lexicon: DataFrame) -> DataFrame:
        """Return each sentence's ``end_offset`` and a ``polarity`` struct of its model and lexicon scores."""
        sentences = with_lexicon_polarity(
            split_sentences(articles), lexicon, "lexicon_sentiment"
        )
        keyed = sentences.withColumn(
            "key", F.struct("article_id", "end_offset", "lexicon_sentiment")
        )
        scored = PolarityModel.load(
            self._spark, f"{self._folder}/models/polarity"
        ).score(keyed, "key")
        scores = F.struct(F.col("polarity").alias("sentiment"), "key.lexicon_sentiment")
        return scored.select(
            "key.article_id", "key.end_offset", scores.alias("polarity")
        )

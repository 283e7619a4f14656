"""Attribute an entity's sentiment to individual lexicon words."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsvane.operators.rollup import REPORT_KEY, rename_to_report_columns


def compute_sentiment_drivers(mentions: DataFrame) -> DataFrame:
    """Compute the ``articles`` count and sentiment ``contribution`` per country, name and lexicon ``word``.

    ``mentions`` must include the lexicon ``hits`` of their sentences. A name's contributions sum to
    its ``avg_sentiment`` in the report. Each mention also emits a sentinel row with a null word,
    which counts mentions and articles within the same aggregations. The input is therefore scanned
    once, and window partitions are bounded by the lexicon size.
    """

    def contribution_struct(word: Column, amount: Column) -> Column:
        return F.struct(word.alias("word"), amount.alias("amount"))

    def normalize_by_count(df: DataFrame, *keys: str) -> DataFrame:
        count = F.max(F.when(F.col("word").isNull(), F.col("amount"))).over(
            Window.partitionBy(*keys)
        )
        return df.withColumn("amount", F.col("amount") / count)

    hit_contributions = F.transform(
        "hits", lambda hit: contribution_struct(hit.word, hit.polarity / F.size("hits"))
    )
    contributions = F.concat(
        hit_contributions,
        F.array(contribution_struct(F.lit(None).cast("string"), F.lit(1.0))),
    )
    by_article = (
        rename_to_report_columns(mentions)
        .select(*REPORT_KEY, "url", F.inline(contributions))
        .groupBy(*REPORT_KEY, "url", "word")
        .agg(F.sum("amount").alias("amount"))
    )
    by_word = (
        normalize_by_count(by_article, *REPORT_KEY, "url")
        .groupBy(*REPORT_KEY, "word")
        .agg(F.count("*").alias("articles"), F.sum("amount").alias("amount"))
    )
    return (
        normalize_by_count(by_word, *REPORT_KEY)
        .dropna(subset="word")
        .withColumnRenamed("amount", "contribution")
    )

"""Analysis of news agendas: each country's article count per entity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsvane.operators.rollup import count_distinct_articles
from newsvane.operators.skew import summary_join, top_n_per_group
from newsvane.session import materialize


def distinctive_entities(mentions: DataFrame, limit: int = 20) -> DataFrame:
    """Return each region's most overrepresented entities relative to their global coverage."""

    def to_decimal(column_name: str) -> Column:
        return F.col(column_name).cast("decimal(18, 0)")

    agendas = materialize(count_distinct_articles(mentions, "region", "entity"))
    region_totals = agendas.groupBy("region").agg(
        F.sum("articles").alias("region_total")
    )
    expected = (
        F.col("region_total").cast("double") * F.col("entity_total") / F.col("total")
    )
    above_expected = (
        summary_join(agendas, region_totals, ["region"])
        .withColumn(
            "entity_total", F.sum("articles").over(Window.partitionBy("entity"))
        )
        .withColumn("total", agendas.agg(F.sum("articles")).scalar())
        .where(
            to_decimal("articles") * to_decimal("total")
            > to_decimal("region_total") * to_decimal("entity_total")
        )
        .withColumn("expected", expected)
        .withColumn(
            "score", (F.col("articles") - F.col("expected")) / F.sqrt("expected")
        )
    )
    order = [F.round("score", 6).desc(), "entity"]
    return top_n_per_group(above_expected, ["region"], order, limit).select(
        "region", "entity", "place", "articles", "expected", "score"
    )


def agenda_similarity(mentions: DataFrame) -> DataFrame:
    """Compute the Jaccard and cosine similarity between the agendas of each pair of regions.

    The self-join only matches regions that share an entity, and each entity has at most one row per
    region, so there are no hot keys. Every region also gets a sentinel row with a null entity and no
    articles, so pairs with no shared entities are still included.
    """
    agendas = materialize(count_distinct_articles(mentions, "region", "entity"))
    article_count = F.col("articles").cast("double")
    region_stats = agendas.groupBy("region").agg(
        F.count("*").alias("entities"),
        F.sqrt(F.sum(article_count * article_count)).alias("length"),
    )
    with_sentinels = agendas.withColumn("articles", article_count).unionByName(
        region_stats, allowMissingColumns=True
    )
    same_entity = F.col("a.entity").eqNullSafe(F.col("b.entity"))
    intersection_size = F.count("a.entity")
    union_size = F.max(F.col("a.entities") + F.col("b.entities")) - intersection_size
    dot_product = F.coalesce(
        F.sum(F.col("a.articles") * F.col("b.articles")), F.lit(0.0)
    )
    return (
        with_sentinels.alias("a")
        .join(
            with_sentinels.alias("b"),
            same_entity & (F.col("a.region") < F.col("b.region")),
        )
        .groupBy(
            F.col("a.region").alias("region_a"), F.col("b.region").alias("region_b")
        )
        .agg(
            intersection_size.alias("shared_entities"),
            (intersection_size / union_size).alias("jaccard"),
            (dot_product / F.max(F.col("a.length") * F.col("b.length"))).alias(
                "cosine"
            ),
        )
    )

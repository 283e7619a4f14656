"""Community detection on the entity graph."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsvane.operators.graph import louvain
from newsvane.operators.network import (
    select_article_entities,
    build_entity_links,
    links_to_edges,
)
from newsvane.operators.skew import lookup_join
from newsvane.session import materialize


def detect_entity_communities(postings: DataFrame) -> DataFrame:
    """Assign each ``entity`` to a ``community``, named after the member with the most articles.

    Louvain runs on the linked entities only. An unlinked entity joins the community that dominates
    most of its articles, or forms a singleton if there is none. ``is_linked`` flags linked entities.
    """
    # Hash the names to keep rows small across iterations. A collision would only put two entities in one community.
    edges = links_to_edges(build_entity_links(postings)).withColumns(
        {endpoint: F.xxhash64(endpoint) for endpoint in ("node", "neighbour")}
    )
    entities = materialize(
        postings.groupBy("entity")
        .agg(F.count("*").alias("articles"), F.xxhash64("entity").alias("node"))
        .join(louvain(edges), "node", "left")
    )
    join_lookup = partial(lookup_join, lookup_rows=entities.count())
    is_linked = F.col("group").isNotNull()
    article_entities = join_lookup(
        select_article_entities(postings), entities, ["entity"], size="articles"
    )
    top_groups = _most_frequent_group(article_entities.where(is_linked), "article")
    votes = lookup_join(
        materialize(article_entities.where(~is_linked).select("article", "entity")),
        top_groups,
        ["article"],
    )
    inferred_groups = _most_frequent_group(votes, "entity").toDF("entity", "adopted_by")
    members = materialize(
        entities.join(inferred_groups, "entity", "left").select(
            "entity",
            "articles",
            is_linked.alias("is_linked"),
            F.coalesce("group", "adopted_by", "node").alias("group"),
        )
    )
    communities = members.groupBy("group").agg(
        F.min(F.struct(-F.col("articles"), "entity")).entity.alias("community"),
        F.count("*").alias("community_size"),
    )
    return join_lookup(members, communities, ["group"], size="community_size").select(
        "entity", "community", "community_size", "articles", "is_linked"
    )


def _most_frequent_group(df: DataFrame, key: str) -> DataFrame:
    top_group = F.max(F.struct("count", "group")).group.alias("group")
    return df.groupBy(key, "group").count().groupBy(key).agg(top_group)

"""Operators for the entity co-occurrence graph.

Two entities are linked if they share at least two articles. All counts are exact: articles are
not truncated and node degree is not capped.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsvane.operators.graph import symmetrize_edges, connected_components, page_rank
from newsvane.operators.skew import (
    SHARD,
    TASK,
    KeyPartitionedRows,
    repartition_with_task_id,
    lookup_join,
    with_row_number,
    estimate_partition_count,
    top_n_per_group,
)
from newsvane.session import materialize, materialize_to_parquet

PAIR = ("entity_a", "entity_b")
NODE_PAIR = ("node_a", "node_b")

# Articles with more entities than this count as long; their pairs are generated in blocks of about this size.
BLOCK_SIZE = 1000


def build_postings(mentions: DataFrame) -> DataFrame:
    """Build the distinct (``url``, ``entity``) pairs that the other operators here take as input.

    ``article`` is a numeric surrogate key that is shuffled in place of the URL.
    """
    by_url = KeyPartitionedRows(
        mentions.select("url", "entity"), "url", split_by="entity"
    )
    # A hot URL is sharded across tasks, so assign its ID up front.
    hot_url_ids = by_url.hot_keys.select(
        "url", (-1 - F.monotonically_increasing_id()).alias("agreed")
    )
    article_id = F.when(F.col("url").isNotNull(), F.coalesce("agreed", "first_row"))
    postings = (
        by_url.rows.distinct()
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("first_row", F.min("row").over(Window.partitionBy("url", SHARD)))
        .join(F.broadcast(hot_url_ids), "url", "left")
        .select("url", "entity", article_id.alias("article"))
    )
    return materialize_to_parquet(postings, "postings")


def select_article_entities(postings: DataFrame) -> DataFrame:
    """Select ``article`` and ``entity``, falling back to ``url`` if there is no ``article`` column."""
    return postings.select(
        F.col("article" if "article" in postings.columns else "url").alias("article"),
        "entity",
    )


class _NodeIndex:
    """Linkable ``entities`` and their ``postings``, keyed by a numeric ``node`` ID.

    Pairs far outnumber entities, so they are shuffled as IDs and the names are joined back last.
    IDs are assigned in descending order of article count.
    """

    def __init__(self, postings: DataFrame):
        postings = select_article_entities(postings)
        # A link requires two shared articles, so prune entities that appear in only one.
        linkable = (
            postings.groupBy("entity")
            .agg(F.count("*").alias("articles"))
            .where(F.col("articles") >= 2)
        )
        self.entities = materialize_to_parquet(
            with_row_number(linkable, [], [F.desc("articles"), "entity"], "node"),
            "entities",
        )
        self._join = partial(lookup_join, lookup_rows=self.entities.count())
        indexed_postings = self._join(
            postings, self.entities, ["entity"], size="articles"
        )
        self.postings = materialize_to_parquet(
            indexed_postings.select("article", "node"), "numbered-postings"
        )

    def describe_ends(self, links: DataFrame, *columns: str) -> DataFrame:
        """Add ``articles`` and the given ``columns`` for both endpoints, suffixed with ``_a`` and ``_b``."""
        for suffix in "ab":
            fields = (
                F.col(name).alias(f"{name}_{suffix}")
                for name in ("node", "articles", *columns)
            )
            links = self._join(
                links,
                self.entities.select(*fields),
                [f"node_{suffix}"],
                size=f"articles_{suffix}",
            )
        return links


def build_entity_links(postings: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return each linked pair ``entity_a`` < ``entity_b`` with its ``shared`` article count."""
    return build_links_with_article_counts(postings, block_size).select(*PAIR, "shared")


def _build_node_links(postings: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return each linked pair ``node_a`` < ``node_b`` with its ``shared`` article count.

    Pair generation is quadratic in article length, and most pairs in a long article occur nowhere
    else. Of two shared articles, the shorter is neither entity's longest, so each entity can skip
    its longest long article without losing a link. Only the candidate pairs found elsewhere are
    then looked up in the skipped articles (prefix filtering; Chaudhuri et al., 2006).
    """
    article_sizes = postings.groupBy("article").agg(F.count("*").alias("size"))
    long_articles = materialize(article_sizes.where(F.col("size") > block_size))
    long_article_count = long_articles.count()
    if long_article_count == 0:
        return _count_pairs(postings.withColumn("blocks", F.lit(1))).where(
            F.col("shared") >= 2
        )

    sized_postings = materialize_to_parquet(
        lookup_join(
            postings, long_articles, ["article"], "left", long_article_count, "size"
        ),
        "sized-postings",
    )
    long_article_postings = sized_postings.where(F.col("size").isNotNull())
    longest_by_node = materialize(
        long_article_postings.groupBy("node").agg(
            F.max(F.struct("size", "article")).alias("longest")
        )
    )
    prefix_postings = (
        lookup_join(long_article_postings, longest_by_node, ["node"])
        .where(F.col("article") != F.col("longest.article"))
        .drop("longest")
        .unionByName(sized_postings.where(F.col("size").isNull()))
        .withColumn("blocks", F.coalesce(F.ceil(F.col("size") / block_size), F.lit(1)))
    )
    return _add_skipped_cooccurrences(
        materialize_to_parquet(_count_pairs(prefix_postings), "pairs"),
        longest_by_node,
        long_article_postings,
    )


def _count_pairs(postings: DataFrame) -> DataFrame:
    """Count the articles in which each pair of nodes co-occurs.

    Each pair of an article's ``blocks`` forms a tile, which bounds how much of the article a task
    processes. Identical tiles, such as those from syndicated articles, are expanded only once. The
    final aggregation is partitioned by the rarer entity, which avoids skew on hub nodes and helps
    the shuffle compress well.
    """
    num_blocks = F.col("blocks")
    block = F.col("block")
    other_block = F.col("other")
    tile_key = ("article", "low", "high")

    def collect_sorted_nodes(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("node"))))

    tiles = materialize_to_parquet(
        postings.select(
            "article",
            "node",
            F.pmod(F.hash("node"), num_blocks).alias("block"),
            F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("other"),
        )
        .withColumns(
            {"low": F.least(block, other_block), "high": F.greatest(block, other_block)}
        )
        .repartition(estimate_partition_count(postings, num_blocks), *tile_key)
        .groupBy(*tile_key)
        .agg(
            collect_sorted_nodes(block <= other_block).alias("lower"),
            collect_sorted_nodes(block > other_block).alias("upper"),
        )
        .groupBy(
            "lower", "upper", (F.col("low") == F.col("high")).alias("is_one_block")
        )
        .count(),
        "tiles",
    )
    avg_partner_count = F.when(
        F.col("is_one_block"), (F.size("lower") - 1) / 2
    ).otherwise(F.size("upper"))
    num_partitions = estimate_partition_count(
        tiles, F.size("lower") * avg_partner_count
    )
    preceding_nodes = F.slice("lower", F.lit(1), F.col("place"))
    partners = F.when(F.col("is_one_block"), preceding_nodes).otherwise(F.col("upper"))
    return (
        repartition_with_task_id(tiles, num_partitions, "lower", "upper")
        .select("*", F.posexplode("lower").alias("place", "node"))
        .select(TASK, "node", "count", F.explode(partners).alias("partner"))
        .groupBy(
            TASK,
            F.least("node", "partner").alias("node_a"),
            F.greatest("node", "partner").alias("node_b"),
        )
        .agg(F.sum("count").alias("shared"))
        .repartition(num_partitions, "node_b")
        .groupBy(*NODE_PAIR)
        .agg(F.sum("shared").alias("shared"))
    )


def _add_skipped_cooccurrences(
    pairs: DataFrame, longest_by_node: DataFrame, long_article_postings: DataFrame
) -> DataFrame:
    """Add the co-occurrences skipped by prefix filtering and return the ``pairs`` that qualify as links.

    For each pair, only the shorter of the two nodes' longest articles can have been missed.
    """
    left_join = partial(lookup_join, how="left", lookup_rows=longest_by_node.count())
    for suffix in "ab":
        pairs = left_join(
            pairs,
            longest_by_node.toDF(f"node_{suffix}", f"longest_{suffix}"),
            [f"node_{suffix}"],
        )
    both_have_skipped_article = (
        F.col("longest_a").isNotNull() & F.col("longest_b").isNotNull()
    )
    a_is_shorter = F.col("longest_a") <= F.col("longest_b")
    probes = pairs.where(both_have_skipped_article).select(
        *NODE_PAIR,
        "shared",
        F.least("longest_a", "longest_b").article.alias("article"),
        F.when(a_is_shorter, F.col("node_b")).otherwise(F.col("node_a")).alias("node"),
    )
    probe_results = lookup_join(
        materialize_to_parquet(probes, "questions"),
        long_article_postings,
        ["article", "node"],
        "left",
        long_article_postings.count(),
    )
    return (
        probe_results.select(
            *NODE_PAIR,
            (F.col("shared") + F.col("size").isNotNull().cast("int")).alias("shared"),
        )
        .unionByName(
            pairs.where(~both_have_skipped_article).select(*NODE_PAIR, "shared")
        )
        .where(F.col("shared") >= 2)
    )


def build_links_with_article_counts(
    postings: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the links with each endpoint's article count as ``articles_a`` and ``articles_b``."""
    node_index = _NodeIndex(postings)
    links = node_index.describe_ends(
        _build_node_links(node_index.postings, block_size), "entity"
    )

    def order_pair_by_name(column: str) -> list[Column]:
        a = F.col(f"{column}_a")
        b = F.col(f"{column}_b")
        is_in_order = F.col("entity_a") < F.col("entity_b")
        return [
            F.when(is_in_order, a).otherwise(b),
            F.when(is_in_order, b).otherwise(a),
        ]

    ordered = links.select(
        *order_pair_by_name("entity"), "shared", *order_pair_by_name("articles")
    )
    return ordered.toDF(*PAIR, "shared", "articles_a", "articles_b")


def links_to_edges(
    links: DataFrame, endpoint_cols: tuple[str, str] = PAIR
) -> DataFrame:
    """Convert links to weighted edges in both directions for the graph algorithms."""
    return symmetrize_edges(
        links.select(*endpoint_cols, "shared").toDF("node", "neighbour", "weight")
    )


def _article_union_count() -> Column:
    return F.col("articles_a") + F.col("articles_b") - F.col("shared")


def compute_cooccurrence(postings: DataFrame) -> DataFrame:
    """Return the links with their ``lift``: observed co-occurrences divided by those expected by chance."""
    total_articles = (
        select_article_entities(postings)
        .agg(F.count_distinct("article").cast("double"))
        .scalar()
    )
    count_product = F.col("articles_a").cast("double") * F.col("articles_b")
    return build_links_with_article_counts(postings).withColumn(
        "lift", F.col("shared") * total_articles / count_product
    )


def related_entities(postings: DataFrame, limit: int = 5) -> DataFrame:
    """Return each entity's top neighbours by Jaccard ``similarity`` of their article sets."""
    links = build_links_with_article_counts(postings).select(
        *PAIR, "shared", F.col("shared") / _article_union_count()
    )
    candidates = symmetrize_edges(
        links.toDF("node", "neighbour", "shared", "similarity")
    )
    order_by = [F.desc("similarity"), F.desc("shared"), "neighbour"]
    return top_n_per_group(candidates, ["node"], order_by, limit).select(
        F.col("node").alias("entity"),
        F.col("neighbour").alias("related"),
        "place",
        "shared",
        "similarity",
    )


def influence(postings: DataFrame) -> DataFrame:
    """Compute each linked entity's degree (``neighbours``) and weighted PageRank (``influence``)."""
    node_index = _NodeIndex(postings)
    ranks = page_rank(links_to_edges(_build_node_links(node_index.postings), NODE_PAIR))
    return ranks.join(node_index.entities, "node").select(
        "entity", F.col("degree").alias("neighbours"), F.col("rank").alias("influence")
    )


def find_story_components(
    postings: DataFrame, similarity_denominator: int = 5
) -> DataFrame:
    """Find connected components over links with Jaccard similarity >= ``1 / similarity_denominator``."""
    node_index = _NodeIndex(postings)
    links = node_index.describe_ends(_build_node_links(node_index.postings))
    strong_links = links.where(
        F.col("shared") * similarity_denominator >= _article_union_count()
    )
    components = connected_components(
        links_to_edges(strong_links, NODE_PAIR).drop("weight")
    )
    members = materialize(components.join(node_index.entities, "node"))
    join = partial(lookup_join, lookup_rows=members.count())
    article_counts = (
        join(
            node_index.postings,
            members.select("node", "component", "articles"),
            ["node"],
            size="articles",
        )
        .groupBy("component")
        .agg(F.count_distinct("article").alias("story_articles"))
    )
    stories = members.groupBy("component").agg(
        F.min("entity").alias("story"), F.max("size").alias("story_size")
    )
    enriched_members = join(
        members,
        materialize(stories.join(article_counts, "component")),
        ["component"],
        size="story_size",
    )
    return enriched_members.select("entity", "story", "story_size", "story_articles")

"""Helpers for testing with small corpora. All texts are synthetic."""

import random
from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id long, text string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key row node leader component_id fingerprint anchor digest start stop stretches vector tile "
    "copies kept n_links score spans kind lang_pred grade word count hits draw token_ids n_tokens decoded_sha256"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def count_shuffles_with_column(column: str, df: DataFrame) -> int:
    """Execute the query and count the shuffles anywhere in its physical plan that include ``column``."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    shuffle_count = 0
    while stack:
        node = stack.pop()
        children = node.children()
        stack += [children.apply(i) for i in range(children.size())]
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else []
        shuffle_count += (
            node.nodeName() == "Exchange"
            and f"{column}:" in node.schema().catalogString()
        )
    return shuffle_count


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir, f"{name}.parquet"))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[frozenset[int]]:
    """Return the connected component of each node in an undirected graph."""
    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    component_by_node = {}
    for node in range(num_nodes):
        if node not in component_by_node:
            visited, frontier = {node}, {node}
            while (
                frontier := set().union(*(neighbours[member] for member in frontier))
                - visited
            ):
                visited |= frontier
            component_by_node |= dict.fromkeys(visited, frozenset(visited))
    return [component_by_node[node] for node in range(num_nodes)]

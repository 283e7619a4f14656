"""Document likelihood scoring with a neural language model trained on the corpus itself.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. The add-one
smoothed token frequencies over all training texts are the prior of a log-bilinear model. Frequent
tokens have their own embeddings; the rest share one and split its probability in proportion to their
frequencies, so probabilities sum to one over the full vocabulary plus one unknown token.

The token counts grow with the corpus, so they stay in a table. Tasks receive only a bounded head
vocabulary of the most frequent words, and the remaining counts are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsvane.llm.batches import pieces, text_bytes, to_list_array
from newsvane.llm.log_bilinear import CONTEXT_TOKENS, LogBilinear, AdagradTrainer
from newsvane.operators.skew import lookup_join
from newsvane.session import materialize_to_parquet

# Words are never empty, so the end token cannot collide with one.
END = b""

_MAX_HEAD_WORD_LENGTH = 64
_MIN_COUNT_FOR_VECTOR = 5
_COUNT_BATCH_BYTES = 1 << 25
_SCORE_BATCH_BYTES = 1 << 21
_SHUFFLE_BATCH_BYTES = 1 << 20
_PARAMETER_SHARDS = 256
_SHARDS_SCHEMA = "shard long, values binary"


@dataclass(frozen=True)
class ModelSize:
    """Vocabulary sizes for the target and context embeddings, and their dimension (``width``).

    ``head_words`` limits the number of word counts each task holds. It must cover all words with
    embeddings; increasing it further does not change the result.
    """

    target_words: int = 16_384
    context_words: int = 2_048
    width: int = 24
    head_words: int = 1 << 18


@dataclass(frozen=True)
class Head:
    """The most frequent training ``words`` with their ``counts``, in descending order."""

    words: pa.Array
    counts: np.ndarray
    target_words: int
    context_words: int

    def encode(self, tokens: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's vocabulary index (``len(words)`` if absent), context IDs and target ID."""
        token_ids = (
            pc.index_in(tokens.flatten(), self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        starts = tokens.offsets.to_numpy()[:-1]
        padding_id = self.context_words + 1
        contexts = [np.minimum(token_ids, self.context_words)]
        for _ in range(CONTEXT_TOKENS):
            contexts.append(np.roll(contexts[-1], 1))
            contexts[-1][starts] = padding_id
        return (
            token_ids,
            np.stack(contexts[1:]),
            np.minimum(token_ids, self.target_words),
        )


@dataclass(frozen=True)
class LanguageModel:
    """Log-bilinear model with a unigram prior; ``counts`` holds every training ``word`` and its ``count``."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    head: Head
    network: LogBilinear

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        size: ModelSize = ModelSize(),
        epochs: int = 1,
    ) -> "LanguageModel":
        """Train on every token in ``docs``; null texts are treated as empty, and rows are not deduplicated.

        In each epoch, every partition trains its own copy and the parameters are averaged, so the
        network depends slightly on the partitioning. With no rows, every token has probability one.
        """
        texts_df = docs.select(text_bytes(text_column).alias("text"))
        partial_counts_df = texts_df.mapInArrow(
            _count_tokens, "word binary, count long"
        )
        counts_df = materialize_to_parquet(
            partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")),
            "token-counts",
        )
        total_tokens, vocab_size = counts_df.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()

        head = _build_head_vocabulary(counts_df, size)
        smoothed_counts = head.counts[: head.target_words] + 1
        smoothed_total = total_tokens + vocab_size + 1
        prior = (
            np.append(smoothed_counts, smoothed_total - smoothed_counts.sum())
            / smoothed_total
        )
        network = LogBilinear(prior, head.context_words + 2, size.width)
        for epoch in range(epochs if total_tokens else 0):
            train = partial(_train_partition, head=head, start=network, epoch=epoch)
            shards_df = (
                texts_df.mapInArrow(train, _SHARDS_SCHEMA)
                .repartition("shard")
                .mapInArrow(_sum_shards, _SHARDS_SCHEMA)
            )
            parameter_sums = b"".join(
                values for _, values in sorted(shards_df.collect())
            )
            network = network.with_parameters(
                np.frombuffer(parameter_sums) / total_tokens
            )
        return cls(counts_df, total_tokens, vocab_size, head, network)

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

        The scores are log10 probabilities of the full text under the unigram prior and the model,
        respectively. A null or empty text consists of only the end token. Null and duplicate IDs are
        preserved, other columns are ignored, and empty input produces an empty result.
        """
        texts_df = docs.select(
            F.col(id_column).cast("long").alias("doc_id"),
            text_bytes(text_column).alias("text"),
        )
        score_texts = partial(
            _score_texts,
            head=self.head,
            network=self.network,
            normalisers=self.network.log_normalisers(),
        )
        schema = "doc_id long, n_tokens long, head_logs double, context_gain double, rare array<binary>"
        indexed_df = texts_df.mapInArrow(score_texts, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
        partial_scores_df = materialize_to_parquet(
            indexed_df.withColumn("n_rare", F.size("rare")), "partial-scores"
        )

        rare_words_df = partial_scores_df.select("row", F.explode("rare").alias("word"))
        rare_stats_df = (
            lookup_join(rare_words_df, self.counts, ["word"])
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
            )
        )
        log_total = float(np.log10(self.train_tokens + self.distinct_tokens + 1))
        base_score = (
            F.col("head_logs")
            + F.coalesce("rare_logs", F.lit(0.0))
            - F.col("n_tokens") * log_total
        )
        return partial_scores_df.join(rare_stats_df, "row", "left").select(
            "doc_id",
            "n_tokens",
            (
                F.col("n_tokens") - F.col("n_rare") + F.coalesce("rare_known", F.lit(0))
            ).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + F.col("context_gain")).alias("score"),
        )


def _tokenize_batch(batch: pa.RecordBatch) -> pa.ListArray:
    """Tokenize each text. A trailing space is appended so the split ends with the empty ``END`` token."""
    padded_texts = pc.binary_join_element_wise(batch["text"], END, b" ").view(
        pa.string()
    )
    return pc.ascii_split_whitespace(
        pc.ascii_lower(pc.ascii_ltrim_whitespace(padded_texts))
    ).cast(pa.list_(pa.binary()))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0

    def count_buffered_tokens() -> pa.RecordBatch:
        return pa.record_batch(
            pa.chunked_array(buffer).value_counts().flatten(), ["word", "count"]
        )

    for batch in pieces(batches, "text"):
        buffer.append(_tokenize_batch(batch).flatten())
        buffered_bytes += buffer[-1].nbytes
        if buffered_bytes >= _COUNT_BATCH_BYTES:
            yield count_buffered_tokens()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield count_buffered_tokens()


def _build_head_vocabulary(counts_df: DataFrame, size: ModelSize) -> Head:
    """Select the most frequent words, taking the cutoff from a count histogram to avoid sorting the long tail."""
    short_words_df = counts_df.where(F.length("word") <= _MAX_HEAD_WORD_LENGTH)
    histogram_df = short_words_df.groupBy("count").agg(F.count("*").alias("words"))
    top_bins = histogram_df.orderBy(F.desc("count")).limit(size.head_words).toArrow()
    eligible_counts = top_bins["count"].to_numpy()[
        np.cumsum(top_bins["words"].to_numpy()) <= size.head_words
    ]
    in_head = (
        F.col("count") >= int(eligible_counts[-1])
        if len(eligible_counts)
        else F.lit(False)
    )
    head = (
        short_words_df.where(in_head)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    head_counts = head["count"].to_numpy()
    num_frequent = int(np.sum(head_counts >= _MIN_COUNT_FOR_VECTOR))
    target_words = min(num_frequent, size.target_words)
    context_words = min(num_frequent, size.context_words)
    return Head(head["word"].combine_chunks(), head_counts, target_words, context_words)


def _train_partition(
    batches: Iterator[pa.RecordBatch], head: Head, start: LogBilinear, epoch: int
) -> Iterator[pa.RecordBatch]:
    """Train for one pass over the partition and yield parameter shards weighted by its token count."""
    trainer = AdagradTrainer(start, [epoch, TaskContext.get().partitionId()])
    token_count = 0
    for batch in pieces(batches, "text", _SHUFFLE_BATCH_BYTES):
        _, contexts, targets = head.encode(_tokenize_batch(batch))
        trainer.learn(contexts, targets)
        token_count += len(targets)
    if token_count:
        yield _pack_shards(
            dict(
                enumerate(
                    np.array_split(
                        trainer.model.parameters * token_count, _PARAMETER_SHARDS
                    )
                )
            )
        )


def _sum_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in pieces(batches, "values"):
        for shard, values in zip(
            batch["shard"].to_pylist(), batch["values"].to_pylist()
        ):
            sums[shard] = sums.get(shard, 0) + np.frombuffer(values, np.float32).astype(
                np.float64
            )
    if sums:
        yield _pack_shards(sums)


def _pack_shards(shards: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": list(shards),
            "values": [values.tobytes() for values in shards.values()],
        }
    )


def _score_texts(
    batches: Iterator[pa.RecordBatch],
    head: Head,
    network: LogBilinear,
    normalisers: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Compute each text's partial score, omitting the counts of ``rare`` words outside the head vocabulary."""
    log_counts = np.append(np.log10(head.counts + 1), 0)
    for batch in pieces(batches, "text", _SCORE_BATCH_BYTES):
        tokens = _tokenize_batch(batch)
        token_ids, contexts, targets = head.encode(tokens)
        context_gains = network.scores(contexts, targets) - normalisers[tuple(contexts)]
        offsets = tokens.offsets.to_numpy().astype(np.int64)
        is_rare = token_ids == len(head.words)
        rare_words = tokens.flatten().filter(is_rare)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "head_logs": np.add.reduceat(log_counts[token_ids], offsets[:-1]),
                "context_gain": np.add.reduceat(
                    context_gains, offsets[:-1], dtype=np.float64
                )
                / np.log(10),
                "rare": to_list_array(
                    rare_words, np.add.reduceat(is_rare, offsets[:-1], dtype=np.int64)
                ),
            }
        )

"""Detect documents that contain exact or approximate matches of benchmark passages.

By the q-gram lemma, a text within k edits of a passage of m characters shares at least
m - q + 1 - kq of its q-grams, all on k + 1 adjacent diagonals. An item's q-grams are indexed
once for all its passages. Shared q-grams are counted with a sliding window along overlapping bands
of diagonals, and only passages that reach this bound are verified with a banded alignment.
The filter has no false negatives (Rasmussen, Stoye and Myers, 2006).

The search never shuffles the corpus: it scans it once per benchmark block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsvane.llm.batches import (
    DOCUMENT_KEY_TYPE,
    code_points,
    decoded,
    document_key,
    pieces,
    text_bytes,
)
from newsvane.llm.ragged import sizes_to_offsets, concat_ranges, chunk_slices
from newsvane.operators.skew import lookup_join, with_row_number
from newsvane.session import materialize_to_parquet
from newsvane.sources.tables import empty_table

_LEAKS = f"key {DOCUMENT_KEY_TYPE}, item_id long, passage string, edits int"
_BYTES_AT_ONCE = 1 << 20
_HITS_AT_ONCE = 1 << 20
_WINDOWS_AT_ONCE = 1 << 17
_BANDS_AT_ONCE = 1 << 13
_ROWS_AT_ONCE = 12
_SECTION_PASSAGES = 4
_NO_MATCH = np.iinfo(np.int64).max
_MULTIPLIER = np.uint32(0x9E3779B1)
# Normalised texts contain no newlines, so newline padding safely separates concatenated texts.
_FILLER = "\n"


@dataclass(frozen=True)
class ContaminationRule:
    """Match criteria for contamination. Texts are compared after normalising case and whitespace.

    A passage is any window of ``passage_words`` words or ``passage_chars`` characters in an item, so
    an excerpt of either length is detected at any offset. A shorter item is a single passage.
    Text under ``min_chars`` is too common to indicate contamination: such items are skipped, and such
    word windows are extended with more words. A match allows ``error_rate`` edits per passage character.
    ``q`` and ``block_passages`` (roughly how much text a task holds in memory, in passage lengths) do
    not affect the result.
    """

    passage_chars: int = 100
    min_chars: int = 30
    error_rate: float = 0.08
    q: int = 9
    block_passages: int = 20_000
    passage_words: int = 13

    def __post_init__(self):
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        if not len(lengths) or self.shared_qgrams(lengths).min() < 1:
            raise ValueError(
                "Some passages could match without a shared q-gram: lower q or error_rate."
            )
        if self.passage_words < 1:
            raise ValueError("A passage needs at least one word.")

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        return np.floor(np.round(lengths * self.error_rate, 9)).astype(np.int64)

    def shared_qgrams(self, lengths: np.ndarray) -> np.ndarray:
        return lengths - self.q + 1 - self.edit_budget(lengths) * self.q

    def passages(self, item_text: str) -> list[str]:
        text = normalized(item_text)
        return [text[start:stop] for start, stop in self.spans(text).tolist()]

    def spans(self, text: str) -> np.ndarray:
        """Return the start and stop offsets of every passage in a normalised text, in ascending order."""
        width = min(len(text), self.passage_chars)
        char_spans = np.arange(len(text) - width + 1)[:, None] + [0, width]
        spaces = np.flatnonzero(code_points(text) == ord(" "))
        starts = np.append(0, spaces + 1)
        stops = np.append(spaces, len(text))
        min_last_words = np.searchsorted(stops, starts + self.min_chars)
        last_words = np.maximum(
            np.arange(len(starts)) + self.passage_words - 1, min_last_words
        )
        word_spans = np.column_stack(
            [
                starts[last_words < len(stops)],
                stops[last_words[last_words < len(stops)]],
            ]
        )
        # Longer word spans contain a character span, so they are already covered.
        spans = np.concatenate(
            [word_spans[word_spans[:, 1] - word_spans[:, 0] < width], char_spans]
        )
        return (
            spans[np.argsort(spans[:, 0], stable=True)]
            if width >= self.min_chars
            else spans[:0]
        )

    def sections(self, item_text: str) -> list[str]:
        """Split an item into overlapping, bounded-length sections that together yield exactly its passages."""
        text = normalized(item_text)
        width = self.passage_chars
        sections = []
        stride = (_SECTION_PASSAGES - 1) * width
        for start in (
            range(0, max(len(text) - width, 1), stride)
            if len(text) >= self.min_chars
            else []
        ):
            # Split a word only if the remaining fragment is too long to be mistaken for a word in a word span.
            min_start = max(start - width, 0)
            stop = start + stride + width
            prev_space = text.rfind(" ", min_start, start)
            next_space = text.find(" ", stop, stop + width)
            sections.append(
                text[
                    max(prev_space + 1, min_start) : (
                        next_space if next_space >= 0 else stop + width
                    )
                ]
            )
        return sections


def normalized(text: str) -> str:
    return " ".join(text.casefold().split())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``passage`` and ``edits`` for each matching document and item section.

    Passages overlap at every offset, so each row reports the one with the fewest edits, the first on ties.
    ``benchmark`` must have ``item_id`` and ``text`` columns. A section shared by several items is reported
    under the smallest id. Null and empty texts on either side never match, and long texts are not
    truncated. Duplicate document rows produce duplicate matches, and null ids are reported as null.
    """
    matches = _match_benchmark_passages(docs, benchmark, rule, id_column, text_column)
    return matches.select("key.doc_id", "item_id", "passage", "edits")


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, ``item_id`` and ``edits`` for each input row.

    The last two describe the closest match from :func:`find_contamination`, with ties broken by the
    smallest item id, and are null for a clean document. Other columns are ignored. An empty benchmark
    marks all documents clean, and an empty corpus gives an empty result.
    """
    matches = _match_benchmark_passages(docs, benchmark, rule, id_column, text_column)
    summary = matches.groupBy("key").agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.min(F.struct("edits", "item_id")).alias("closest"),
    )
    keys = docs.select(document_key(id_column, text_column).alias("key"))
    return lookup_join(keys, summary, ["key"], "left", matches.count()).select(
        "key.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "closest.item_id",
        "closest.edits",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    matches = _match_benchmark_passages(docs, benchmark, rule, id_column, text_column)
    keyed_docs = docs.select(
        document_key(id_column, text_column).alias("key"), F.struct("*").alias("row")
    )
    return lookup_join(
        keyed_docs, matches.select("key").distinct(), ["key"], "anti", matches.count()
    ).select("row.*")


def _match_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule,
    id_column: str,
    text_column: str,
) -> DataFrame:
    sections = _build_numbered_sections(benchmark, rule)
    block_size = max(rule.block_passages // _SECTION_PASSAGES, 1)
    texts = docs.select(
        document_key(id_column, text_column).alias("key"),
        text_bytes(text_column).alias("text"),
    )
    match_dfs = [empty_table(docs.sparkSession, _LEAKS)]
    for offset in range(0, sections.count(), block_size):
        block = sections.where(F.col("number").between(offset + 1, offset + block_size))
        match_dfs.append(
            materialize_to_parquet(
                texts.mapInArrow(PassageIndex(block.toArrow(), rule).scan, _LEAKS),
                "leaks",
            )
        )
    return reduce(DataFrame.union, match_dfs)


def _build_numbered_sections(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    def split_into_sections(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sections = pa.array(
                map(rule.sections, decoded(batch["text"])), pa.list_(pa.string())
            )
            item_ids = batch["item_id"].take(sections.value_parent_indices())
            yield pa.record_batch({"item_id": item_ids, "passage": sections.flatten()})

    items = benchmark.select(
        F.col("item_id").cast("long"), text_bytes("text").alias("text")
    )
    sections = items.mapInArrow(split_into_sections, "item_id long, passage string")
    distinct_sections = sections.groupBy("passage").agg(
        F.min("item_id").alias("item_id")
    )
    return materialize_to_parquet(
        with_row_number(distinct_sections, [], ["passage"], "number"), "sections"
    )


class PassageIndex:
    """A q-gram hash index over a block of sections. Hash collisions only add candidate bands to verify.

    Each ``passage`` value in the block is a section, which represents all the passages it contains.
    """

    def __init__(self, block: pa.Table, rule: ContaminationRule):
        self._item_ids = block["item_id"].combine_chunks()
        self._rule = rule
        self._sections = block["passage"].to_pylist()
        sizes = np.array([len(section) for section in self._sections])
        self._points = code_points("".join(self._sections))
        self._origins = sizes_to_offsets(sizes)
        self._width = int(sizes.max())

        spans = [rule.spans(section).astype(np.int32) for section in self._sections]
        passage_counts = [len(section_spans) for section_spans in spans]
        self._first_passages = sizes_to_offsets(passage_counts)[:-1]
        self._starts, stops = np.concatenate(spans).T
        self._lengths = stops - self._starts
        self._needed = rule.shared_qgrams(self._lengths).astype(np.int32)
        self._least_needed = np.minimum.reduceat(self._needed, self._first_passages)
        # Most bands have few hits. Sort each section's passages by required hits to skip those that need more.
        sort_keys = (
            np.repeat(np.arange(len(sizes)) * rule.passage_chars, passage_counts)
            + self._needed
        )
        self._by_demand = np.argsort(sort_keys, stable=True).astype(np.int32)
        self._satisfied = np.cumsum(
            np.bincount(sort_keys, minlength=len(sizes) * rule.passage_chars + 1)
        )
        # A band spans two cells of diagonals, so any k + 1 adjacent diagonals fall within some band.
        self._cell = max(int(rule.edit_budget(self._lengths.max())), 1)

        positions = concat_ranges(self._origins[:-1], sizes - rule.q + 1)
        hashes = _qgram_hashes(self._points, rule.q)[positions]
        order = np.argsort(hashes)
        self._section = np.repeat(
            np.arange(len(sizes), dtype=np.int32), sizes - rule.q + 1
        )[order]
        self._offset = (positions[order] - self._origins[self._section]).astype(
            np.int32
        )
        self._hashes, self._counts = np.unique(hashes, return_counts=True)
        self._firsts = sizes_to_offsets(self._counts)

        self._sieve_shift = 32 - min(len(self._hashes).bit_length() + 5, 24)
        self._sieve = np.zeros(1 << (32 - self._sieve_shift), bool)
        self._sieve[self._hashes >> self._sieve_shift] = True

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", _BYTES_AT_ONCE):
            if matches := self.closest(decoded(batch["text"])):
                (rows, sections), (edits, passages) = map(list, zip(*matches)), zip(
                    *matches.values()
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(rows),
                        "item_id": self._item_ids.take(sections),
                        "passage": pa.array(passages, pa.string()),
                        "edits": pa.array(edits, pa.int32()),
                    }
                )

    def search(self, texts: list[str]) -> dict[tuple[int, int], int]:
        """Return the minimum edit distance for each matching (text index, section index) pair."""
        return {pair: edits for pair, (edits, _) in self.closest(texts).items()}

    def closest(self, texts: list[str]) -> dict[tuple[int, int], tuple[int, str]]:
        """Return the edit distances of :meth:`search`, each with the first passage at that distance."""
        padding = _FILLER * (self._rule.passage_chars + 4 * self._cell + 2)
        parts = [normalized(text) + padding for text in texts]
        points = code_points(padding + "".join(parts))
        boundaries = len(padding) // 2 + sizes_to_offsets(list(map(len, parts)))[1:-1]
        best_ranks = {}
        for sections, passages, diagonals, min_edits in self._promising_passages(
            points
        ):
            rows = np.searchsorted(boundaries, diagonals + self._lengths[passages] // 2)
            pairs, pair_indices = np.unique(rows << 32 | sections, return_inverse=True)
            # Rank by edits, then passage. Verifying each pair's smallest lower bound first usually prunes the rest.
            lower_bounds, (min_bounds, ranks) = min_edits << 32 | passages, np.full(
                (2, len(pairs)), _NO_MATCH
            )
            np.minimum.at(min_bounds, pair_indices, lower_bounds)
            for pass_mask in (
                lower_bounds == min_bounds[pair_indices],
                lower_bounds > min_bounds[pair_indices],
            ):
                pending = np.flatnonzero(
                    pass_mask & (lower_bounds < ranks[pair_indices])
                )
                for start in range(0, len(pending), _BANDS_AT_ONCE):
                    batch = pending[start : start + _BANDS_AT_ONCE]
                    edits = self._align(
                        points, sections[batch], passages[batch], diagonals[batch]
                    )
                    is_match = edits <= self._rule.edit_budget(
                        self._lengths[passages[batch]]
                    )
                    np.minimum.at(
                        ranks,
                        pair_indices[batch][is_match],
                        (edits << 32 | passages[batch])[is_match],
                    )
            for key, rank in np.column_stack([pairs, ranks])[
                ranks < _NO_MATCH
            ].tolist():
                best_ranks[key] = min(rank, best_ranks.get(key, rank))

        matches = {}
        for key, rank in best_ranks.items():
            (row, section), (edits, passage) = divmod(key, 1 << 32), divmod(
                rank, 1 << 32
            )
            matches[row, section] = (
                edits,
                self._sections[section][self._starts[passage] :][
                    : self._lengths[passage]
                ],
            )
        return matches

    def _shared_qgrams(
        self, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and index positions of q-gram hits, in chunks that overlap by the maximum match length."""
        hashes = _qgram_hashes(points, self._rule.q)
        positions = np.flatnonzero(self._sieve[hashes >> self._sieve_shift])
        entries = np.searchsorted(self._hashes[:-1], hashes[positions])
        is_hit = self._hashes[entries] == hashes[positions]
        positions = positions[is_hit]
        starts = self._firsts[entries[is_hit]]
        counts = self._counts[entries[is_hit]]

        overlap = self._rule.passage_chars + self._cell
        for chunk in chunk_slices(counts, _HITS_AT_ONCE):
            chunk = slice(
                chunk.start,
                np.searchsorted(positions, positions[chunk.stop - 1] + overlap),
            )
            yield np.repeat(positions[chunk], counts[chunk]), concat_ranges(
                starts[chunk], counts[chunk]
            )

    def _promising_passages(
        self, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the candidate passages that meet the q-gram lemma's bound within a band.

        Each candidate has a section index, a passage index, a start position in the text according to
        the band's first diagonal, and a lower bound on the edit distance based on its missing q-grams.
        """
        q, width = self._rule.q, self._width
        cell_count = (len(points) + width) // self._cell + 2
        for positions, entries in self._shared_qgrams(points):
            offsets = self._offset[entries]
            cells = (
                self._section[entries].astype(np.int64) * cell_count
                + (positions - offsets + width) // self._cell
            )
            hits = np.sort(cells * width + offsets)
            cells, hit_counts = np.unique(cells, return_counts=True)
            hit_counts[:-1] += np.where(np.diff(cells) == 1, hit_counts[1:], 0)
            has_min_hits = hit_counts >= self._least_needed[cells // cell_count]
            cells = cells[has_min_hits]
            hit_counts = np.minimum(hit_counts[has_min_hits], self._rule.passage_chars)
            first_passages = self._first_passages[cells // cell_count]
            counts = (
                self._satisfied[
                    cells // cell_count * self._rule.passage_chars + hit_counts
                ]
                - first_passages
            )
            for chunk in chunk_slices(counts, _WINDOWS_AT_ONCE):
                bands = np.repeat(cells[chunk], counts[chunk])
                passages = self._by_demand[
                    concat_ranges(first_passages[chunk], counts[chunk])
                ]
                starts, qgram_counts = (
                    bands * width + self._starts[passages],
                    self._lengths[passages] - q + 1,
                )
                window_hits = sum(
                    hits.searchsorted(start + qgram_counts) - hits.searchsorted(start)
                    for start in (starts, starts + width)
                )
                is_candidate = window_hits >= self._needed[passages]
                sections, first_cells = np.divmod(bands[is_candidate], cell_count)
                diagonals = (
                    first_cells * self._cell
                    - width
                    + self._starts[passages[is_candidate]]
                )
                yield sections, passages[is_candidate], diagonals, (
                    np.maximum(qgram_counts - window_hits, 0)[is_candidate] + q - 1
                ) // q

    def _align(
        self,
        points: np.ndarray,
        sections: np.ndarray,
        passages: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Compute each passage's banded edit distance. Results above the edit budget may be inexact.

        A band is identified by its first cell with a hit, so the alignment may extend one cell lower.
        """
        band = np.arange(-self._cell, 2 * self._cell)
        lengths = self._lengths[passages]
        starts = self._origins[sections] + self._starts[passages]
        budgets = self._rule.edit_budget(lengths)
        edits = np.zeros(len(passages), np.int64)
        active = np.arange(len(passages))
        costs = np.zeros((len(band), len(passages)), np.int32)
        for first_row in range(0, lengths.max(), _ROWS_AT_ONCE):
            rows = first_row + np.arange(_ROWS_AT_ONCE)
            columns = first_row + np.arange(band[0], band[-1] + _ROWS_AT_ONCE)
            passage_points = self._points.take(
                starts[active] + rows[:, None], mode="clip"
            )
            text_points = points.take(diagonals[active] + columns[:, None], mode="clip")
            for row in range(_ROWS_AT_ONCE):
                next_costs = costs + (
                    text_points[row : row + len(band)] != passage_points[row]
                )
                np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
                for pos in range(1, len(band)):
                    np.minimum(
                        next_costs[pos], next_costs[pos - 1] + 1, out=next_costs[pos]
                    )
                costs = np.where(first_row + row < lengths[active], next_costs, costs)
            # The minimum cost never decreases between rows, so over-budget alignments can be pruned early.
            edits[active] = costs.min(axis=0)
            within_budget = edits[active] <= budgets[active]
            active = active[within_budget]
            costs = costs.compress(within_budget, axis=1)
            if not len(active):
                break
        return edits


def _qgram_hashes(points: np.ndarray, q: int) -> np.ndarray:
    count = len(points) - q + 1
    hashes = np.zeros(count, np.uint32)
    for shift in range(q):
        hashes += points[shift : shift + count]
        hashes *= _MULTIPLIER
    return hashes

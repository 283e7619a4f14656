"""Recompression: a parse in which identical passages get the same symbols, except near their boundaries.

Each round replaces every run of a repeated symbol with a new symbol, partitions the alphabet into
left and right halves, and replaces every adjacent left-right pair with a new symbol (Jez,
"Recompression: a simple and powerful technique for word equations", 2016). A new symbol's name is
a hash of its parts, so all tasks agree on the names and halves without a shared dictionary.

Each symbol also tracks its *context*: the range of words that determined how it was formed. The
same words produce the same symbol at any position. Symbols whose context lies inside a window
therefore depend only on that window's words, and identical windows select the same anchor.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

# A symbol of this many words is rarely shared by chance, so a longer one is no better as an anchor.
_DISTINCTIVE_WORDS = 8
_WINDOWS_PER_BATCH = 1 << 16
# Odd multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class Symbols(NamedTuple):
    """Parallel arrays in which symbol i covers words ``start[i]:stop[i]`` and has context ``low[i]:high[i]``."""

    name: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(field[indices] for field in self))


def window_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """Return the key of the top-ranked interior symbol in each sliding window of ``words`` (64-bit ids).

    Identical windows get the same key, and adjacent windows usually share one. A window with no
    interior symbol, such as one inside a long run, gets zero.
    """
    # A key depends only on its window, so a long text can be parsed in overlapping batches.
    batch_starts = range(0, max(len(words), 1), _WINDOWS_PER_BATCH)
    return np.concatenate(
        [
            _select_best_keys(words[start:][: _WINDOWS_PER_BATCH + window - 1], window)
            for start in batch_starts
        ]
    )


def _select_best_keys(words: np.ndarray, window: int) -> np.ndarray:
    # Sparse table: best_keys[k][i] is the best key among symbols inside all 2**k windows starting from i.
    best_keys = np.zeros((window.bit_length(), len(words)), np.uint64)
    for symbols in _generate_symbols(words, window):
        first_window = np.maximum(symbols.high - window, 0)
        num_windows = symbols.low - first_window + 1
        level = np.frexp(num_windows)[1].astype(np.int64) - 1
        keys = _anchor_keys(symbols)
        flat_indices = level * len(words) + first_window
        np.maximum.at(best_keys.ravel(), flat_indices, keys)
        np.maximum.at(
            best_keys.ravel(), flat_indices + num_windows - (1 << level), keys
        )
    for level in range(len(best_keys) - 1, 0, -1):
        half = 1 << (level - 1)
        child_keys = best_keys[level - 1]
        np.maximum(child_keys, best_keys[level], out=child_keys)
        np.maximum(child_keys[half:], best_keys[level][:-half], out=child_keys[half:])
    return best_keys[0][: max(len(words) - window + 1, 0)]


def _anchor_keys(symbols: Symbols) -> np.ndarray:
    """Build keys that rank symbols by capped length, then by narrowest context, which fits more windows."""
    length = np.minimum(symbols.stop - symbols.start, _DISTINCTIVE_WORDS) - 1
    narrowness = 63 - np.minimum(symbols.high - symbols.low, 63)
    return (length << 6 | narrowness).astype(np.uint64) << np.uint64(
        55
    ) | symbols.name >> np.uint64(9)


def _generate_symbols(words: np.ndarray, window: int) -> Iterator[Symbols]:
    """Yield each step's new symbols whose context fits in a window, stopping once no symbol fits."""

    def find_eligible(candidates: Symbols) -> np.ndarray:
        in_bounds = (candidates.low >= 0) & (candidates.high <= len(words))
        return np.flatnonzero(in_bounds & (candidates.high - candidates.low <= window))

    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions + 1, positions, positions + 1)
    for round_number in count(1):
        if not len(find_eligible(symbols)):
            return
        symbols, runs = _compress_runs(symbols, words)
        symbols, pairs = _compress_pairs(symbols, round_number)
        yield runs.take(find_eligible(runs))
        yield pairs.take(find_eligible(pairs))


def _compress_runs(symbols: Symbols, words: np.ndarray) -> tuple[Symbols, Symbols]:
    """Merge each run of identical symbols into one symbol.

    One adjacent word of context usually proves that a neighbour differs; otherwise the context is
    extended over the whole neighbour.
    """
    first_words = words[symbols.start]
    last_words = words[symbols.stop - 1]
    padded = symbols._replace(
        low=np.minimum(symbols.low, symbols.start - 1),
        high=np.maximum(symbols.high, symbols.stop + 1),
    )
    needs_previous = last_words[1:] == last_words[:-1]
    needs_next = first_words[:-1] == first_words[1:]
    extended = _extend_context(
        padded, np.append(False, needs_previous), np.append(needs_next, False)
    )
    return _merge(extended, symbols.name[1:] == symbols.name[:-1])


def _compress_pairs(symbols: Symbols, round_number: int) -> tuple[Symbols, Symbols]:
    """Merge left-right pairs. A left symbol depends only on the next symbol, and a right one on the previous."""
    is_left = _mix_hash(symbols.name + np.uint64(round_number)).view(np.int64) < 0
    return _merge(
        _extend_context(symbols, ~is_left, is_left), is_left[:-1] & ~is_left[1:]
    )


def _extend_context(
    symbols: Symbols, needs_previous: np.ndarray, needs_next: np.ndarray
) -> Symbols:
    """Extend each symbol's context over that of the neighbours it depends on, or past the text boundary."""
    low = np.concatenate([[-1], symbols.low, symbols.low[-1:]], dtype=np.int32)
    high = np.concatenate([[0], symbols.high, symbols.stop[-1:] + 1], dtype=np.int32)
    indices = np.arange(1, len(low) - 1)
    prev_indices = indices - needs_previous
    next_indices = indices + needs_next
    return symbols._replace(
        low=np.minimum(symbols.low, np.minimum(low[prev_indices], low[next_indices])),
        high=np.maximum(
            symbols.high, np.maximum(high[prev_indices], high[next_indices])
        ),
    )


def _merge(symbols: Symbols, merge_mask: np.ndarray) -> tuple[Symbols, Symbols]:
    """Merge symbols i and i + 1 wherever ``merge_mask[i]`` is true. Return (all symbols, new symbols)."""
    first_indices = np.flatnonzero(np.append(True, ~merge_mask))
    last_indices = np.append(first_indices[1:], len(symbols.name)) - 1
    merged = symbols.take(first_indices)._replace(stop=symbols.stop[last_indices])
    source_indices = np.flatnonzero(merge_mask) + 1
    target_indices = source_indices - np.arange(1, len(source_indices) + 1)
    np.minimum.at(merged.low, target_indices, symbols.low[source_indices])
    np.maximum.at(merged.high, target_indices, symbols.high[source_indices])

    new_indices = np.flatnonzero(last_indices > first_indices)
    merge_counts = (last_indices[new_indices] - first_indices[new_indices]).astype(
        np.uint64
    )
    merged.name[new_indices] = _mix_hash(
        _mix_hash(merged.name[new_indices] + merge_counts)
        + symbols.name[last_indices[new_indices]]
    )
    return merged, merged.take(new_indices)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _GOLDEN
    return (values ^ values >> np.uint64(32)) * _MIX

"""Array helpers that keep processing time near-linear in the length of an article."""

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHORT_ARRAY_THRESHOLD = 32


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    Spark re-evaluates an expression inside a lambda for every element; binding it first avoids that.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` for a select so that downstream filters reuse the result instead of recomputing it."""
    return F.explode(F.array(value))


def scan(
    items: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return every state of a left fold: ``initial``, then the state after each item.

    Spark copies the accumulator at every step, so collecting the states in it takes quadratic
    time. Long arrays are therefore split into blocks: the first pass computes only the initial
    state of each block, and the second scans within each block.
    """

    def scan_in_blocks(array: Column) -> Column:
        block_size = F.cbrt(F.size(array)).cast("int")
        block_starts = F.sequence(F.lit(1), F.size(array), block_size)

        def fold_block(state: Column, start: Column) -> Column:
            return F.aggregate(F.slice(array, start, block_size), state, step)

        def scan_block(start: Column, state: Column) -> Column:
            return F.slice(
                _scan_short_array(F.slice(array, start, block_size), state, step),
                F.lit(2),
                block_size,
            )

        initial_states = F.slice(
            _scan_short_array(block_starts, initial, fold_block),
            F.lit(1),
            F.size(block_starts),
        )
        return F.concat(
            F.array(initial),
            F.flatten(F.zip_with(block_starts, initial_states, scan_block)),
        )

    def scan_array(array: Column) -> Column:
        is_short = F.size(array) <= _SHORT_ARRAY_THRESHOLD
        return F.when(is_short, _scan_short_array(array, initial, step)).otherwise(
            scan_in_blocks(array)
        )

    return bind(items, scan_array)


def _scan_short_array(
    items: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    def append_state(states: Column, item: Column) -> Column:
        return F.concat(states, F.array(step(F.element_at(states, -1), item)))

    return F.aggregate(items, F.array(initial), append_state)


def boundary_offsets(segments: Column) -> Column:
    """Return the start offsets of consecutive text segments plus the final end offset, in code points."""
    return scan(segments, F.lit(0), lambda offset, segment: offset + F.length(segment))


def find_lower_bound(sorted_items: Column, field: str, target: Column) -> Column:
    """Binary search an ascending array for the first struct with ``field`` >= ``target``; null if none."""
    bits = F.sequence(F.log2(F.size(sorted_items) + 1).cast("int"), F.lit(0), F.lit(-1))
    strides = F.transform(bits, lambda bit: F.pow(2, bit).cast("int"))

    def advance(index: Column, stride: Column) -> Column:
        is_below_target = F.get(sorted_items, index + stride - 1)[field] < target
        return F.when(is_below_target, index + stride).otherwise(index)

    return F.get(sorted_items, F.aggregate(strides, F.lit(0), advance))


def mean_or_zero(numbers: Column) -> Column:
    total = F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)
    return total / F.greatest(F.size(numbers), F.lit(1))


def dictionary(
    entries: Mapping[str, object], value_type: str
) -> Callable[[Column], Column]:
    """Build a constant-time lookup function over ``entries`` that returns null for missing keys.

    Spark map lookups are linear scans, so the entries are hashed into an array of small maps.
    They are embedded in the query plan, so the caller must limit their number.
    """
    buckets: list[dict] = [{} for _ in range(len(entries) + 1)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    hash_table = F.from_json(
        F.lit(json.dumps(buckets)), f"array<map<string, {value_type}>>"
    )
    return lambda key: F.try_element_at(
        F.get(hash_table, (F.crc32(key) % len(buckets)).cast("int")), key
    )

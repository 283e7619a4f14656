"""Token feature templates and vectorized inference for a fitted name tagger."""

import sys
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTSIDE, BEGINS, CONTINUES = 0.0, 1.0, 2.0


def build_feature_templates(
    shape: Mapping[int, object],
    word: Mapping[int, object],
    suffix: object,
    length: object,
) -> list[list]:
    """Return the components of each token feature. ``shape`` and ``word`` are keyed by offset from the token."""
    return [
        [shape[0]],
        [shape[-1], shape[0]],
        [shape[-1], shape[0], shape[1]],
        list(shape.values()),
        [word[0]],
        [word[-1], shape[0]],
        [shape[0], word[1]],
        [shape[0], suffix],
        [shape[-1], shape[0], shape[1], length],
    ]


def build_name_finder(
    weights: np.ndarray, intercepts: np.ndarray
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that finds a sentence's name spans without creating per-token feature vectors.

    The input is a struct of the space-joined ``tokens``, ``words`` and ``shapes``, plus ``pieces``:
    an array of the tokens with their leading whitespace.
    """

    @F.arrow_udf("array<struct<start_offset: int, end_offset: int>>")
    def find_names(sentences: pa.Array) -> pa.Array:
        pieces = sentences.field("pieces")
        counts = pc.list_value_length(pieces).to_numpy()
        bounds = np.append(0, np.cumsum(counts))
        index = np.arange(bounds[-1])
        sent_start = np.repeat(bounds[:-1], counts)
        sent_end = np.repeat(bounds[1:], counts)

        def get_context(field: str, radius: int) -> dict[int, pa.Array]:
            items = pc.split_pattern(
                sentences.field(field).filter(counts > 0), " "
            ).flatten()
            positions = {
                offset: index + offset for offset in range(-radius, radius + 1)
            }
            return {
                offset: items.take(
                    pa.array(pos, mask=(pos < sent_start) | (pos >= sent_end))
                ).fill_null("")
                for offset, pos in positions.items()
            }

        tags = _classify(
            get_context("shapes", 2), get_context("words", 1), weights, intercepts
        )
        in_name = tags != OUTSIDE
        continues = (tags == CONTINUES) & np.roll(in_name, 1) & (index > sent_start)
        first_idx = np.flatnonzero(in_name & ~continues)
        last_idx = np.flatnonzero(in_name & ~np.roll(continues, -1))
        cumulative_chars = np.append(
            0, np.cumsum(pc.utf8_length(pieces.flatten()).to_numpy())
        )
        ends = cumulative_chars[1:] - cumulative_chars[sent_start]
        starts = ends - pc.utf8_length(get_context("tokens", 0)[0]).to_numpy()
        span_offsets = [
            pa.array(values, pa.int32())
            for values in (starts[first_idx], ends[last_idx])
        ]
        spans = pa.StructArray.from_arrays(span_offsets, ["start_offset", "end_offset"])
        return pa.ListArray.from_arrays(
            pa.array(np.searchsorted(first_idx, bounds), pa.int32()), spans
        )

    return find_names


def _classify(
    shape: dict, word: dict, weights: np.ndarray, intercepts: np.ndarray
) -> np.ndarray:
    suffix = pc.utf8_slice_codeunits(word[0], -3)
    length = pc.utf8_length(word[0]).cast(pa.string())
    margins = np.zeros((len(length), len(intercepts)))
    for template_id, parts in enumerate(
        build_feature_templates(shape, word, suffix, length)
    ):
        string_parts = (part.cast(pa.string()) for part in parts)
        features = pc.binary_join_element_wise(
            str(template_id), *string_parts, " "
        ).dictionary_encode()
        margins += weights.T[
            hash_feature_indices(features.dictionary, weights.shape[1])
        ].take(features.indices.to_numpy(), axis=0)
    return (margins + intercepts).argmax(axis=1)


def hash_feature_indices(features: pa.Array, num_features: int) -> np.ndarray:
    """Return the index that ``HashingTF`` assigns to each feature, using 32-bit MurmurHash3 with seed 42."""

    def rotate_left(value: np.ndarray, bits: int) -> np.ndarray:
        return value << bits | value >> (32 - bits)

    def mix_block(offsets: np.ndarray, width: np.ndarray | int) -> np.ndarray:
        block = (
            (data[offsets[:, None] + np.arange(4)] * (np.arange(4) < width))
            .view("<u4")
            .ravel()
        )
        return rotate_left(block * np.uint32(0xCC9E2D51), 15) * np.uint32(0x1B873593)

    sizes = pc.binary_length(features).to_numpy()
    data = np.frombuffer(
        b"".join(
            [*features.cast(pa.binary()).to_numpy(zero_copy_only=False), bytes(4)]
        ),
        np.uint8,
    )
    ends = np.cumsum(sizes)
    offsets = ends - sizes
    hashes = np.full(len(sizes), 42, np.uint32)
    active = np.arange(len(sizes))
    while len(active := active[offsets[active] + 4 <= ends[active]]):
        hashes[active] = rotate_left(
            hashes[active] ^ mix_block(offsets[active], 4), 13
        ) * 5 + np.uint32(0xE6546B64)
        offsets[active] += 4
    hashes ^= mix_block(offsets, (ends - offsets)[:, None]) ^ sizes.astype(np.uint32)
    for bits, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        hashes = (hashes ^ hashes >> bits) * np.uint32(factor)
    return hashes.view(np.int32) % num_features

"""Byte-pair encoding and decoding of text columns, using a ``tokenizer.json`` vocabulary."""

import json
import unicodedata
from array import array
from collections.abc import Callable
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from newsvane.llm.batches import (
    decoded,
    map_in_chunks,
    text_bytes,
    to_list_array,
    to_struct_array,
)

# The pattern that the ByteLevel pre-tokenizer uses to split text into words.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The pattern for vocabularies with an end-of-word suffix. Drops whitespace and keeps runs of letters intact.
SPACELESS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 64
_NO_SYMBOL = -1
_COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


class BpeTokenizer:
    """A byte-level BPE tokenizer whose ``encode`` and ``decode`` return column expressions.

    Texts are never truncated or padded. No special tokens are added, but those already present
    in a text are encoded as such. Null text is treated as empty and produces no tokens. Rows are
    processed independently, so duplicate rows, extra columns and empty tables need no special
    handling. Encoding a word of n bytes takes O(n log n) time, even for very long words.

    Raises ``ValueError`` if the tokenizer spec requires an unsupported step.
    """

    def __init__(self, spec: dict):
        _check_supported(spec)
        model = spec["model"]
        vocabulary = spec["model"]["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs
        ]
        self._ranks = _ranks_by_symbol(self._merges, max(vocabulary.values()) + 1)

        byte_chars = _bytes_to_unicode()
        suffix = model.get("end_of_word_suffix") or ""
        self._byte_ids = [vocabulary[char] for char in byte_chars]
        self._last_byte_ids = [vocabulary[char + suffix] for char in byte_chars]
        self._word_pattern = regex.compile(_word_pattern(spec["pre_tokenizer"]))
        self._drops_space = self._word_pattern.pattern == SPACELESS_PATTERN
        steps = _flatten_steps(spec["normalizer"], "normalizers")
        if self._drops_space and [
            step for step in steps if step["type"] == "Replace"
        ] == [_COLLAPSE_SPACE]:
            steps.remove(_COLLAPSE_SPACE)
        self._normalizers = [_build_normalizer(step) for step in steps]

        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = map(
            regex.escape, sorted(self._special_ids, key=len, reverse=True)
        )
        self._special_pattern = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")

        has_byte_decoder = spec["decoder"] is not None
        self._separator = b"" if has_byte_decoder else b" "
        self._token_bytes = _token_bytes(
            vocabulary, self._special_ids, has_byte_decoder
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "BpeTokenizer":
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as an ``array<int>`` of token ids."""
        encode = partial(self._encode_texts, words=self._new_cache())
        return map_in_chunks(encode, text_bytes(text), "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ``ids`` to a string, skipping unknown and null ids.

        With a byte-level decoder, this restores the text. Without a decoder, it joins the raw
        vocabulary tokens with spaces. A null array decodes to null.
        """
        return map_in_chunks(
            self._concatenate, F.col(ids) if isinstance(ids, str) else ids, "string"
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and ``decoded`` text, using one Python worker per task instead of two."""
        word_cache = self._new_cache()

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode_texts(texts, word_cache)
            return to_struct_array(ids=ids, decoded=self._concatenate(ids))

        return map_in_chunks(
            encode_and_decode, text_bytes(text), "ids array<int>, decoded string"
        )

    def _new_cache(self) -> "_WordCache":
        return _WordCache(
            self._encode_word, self._find_words if self._drops_space else None
        )

    def _find_words(self, text: str) -> list[str]:
        return self._word_pattern.findall(text, concurrent=False)

    def _concatenate(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(_NO_SYMBOL).to_numpy()
        tokens = self._token_bytes.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._token_bytes)))
        )
        row_indices = (
            pc.list_parent_indices(id_lists).filter(tokens.is_valid()).to_numpy()
        )
        known_tokens = to_list_array(
            tokens.drop_null(), np.bincount(row_indices, minlength=len(id_lists))
        )
        texts = pa.array(
            decoded(pc.binary_join(known_tokens, self._separator)), pa.string()
        )
        return pc.if_else(id_lists.is_valid(), texts, None)

    def _encode_texts(self, texts: pa.Array, words: "_WordCache") -> pa.Array:
        ids = [
            np.frombuffer(self._encode_text(text, words), np.int32)
            for text in decoded(texts)
        ]
        return to_list_array(np.concatenate(ids), [len(row_ids) for row_ids in ids])

    def _encode_text(self, text: str, words: "_WordCache") -> bytes:
        packed = []
        for index, part in enumerate(self._special_pattern.split(text)):
            if index % 2:
                packed.append(array("i", [self._special_ids[part]]).tobytes())
                continue
            for normalize in self._normalizers:
                part = normalize(part)
            packed.extend(
                map(
                    words.__getitem__,
                    part.split(" ") if self._drops_space else self._find_words(part),
                )
            )
        return b"".join(packed)

    def _encode_word(self, word: str) -> bytes:
        data = word.encode()
        symbols = [self._byte_ids[byte] for byte in data]
        symbols[-1] = self._last_byte_ids[data[-1]]
        return array("i", self._merge(symbols)).tobytes()

    def _merge(self, symbols: list[int]) -> list[int]:
        """Apply merges to a doubly linked list of symbols in rank order, leftmost first on ties.

        Heap entries invalidated by a merge are deleted lazily: they stay in the heap and are
        skipped when popped. Each entry packs a rank and a position into a single integer that
        sorts like ``(rank, position)``.
        """
        merges = self._merges
        ranks = self._ranks
        size = len(symbols)
        heap = [
            rank * size + pos
            for pos in range(size - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        # One sentinel terminates both ends of the list, since index -1 wraps around to the last element.
        symbols.append(_NO_SYMBOL)
        prev_links = [*range(-1, size)]
        next_links = [*range(1, size + 1)]
        while heap:
            entry = heappop(heap)
            left = entry % size
            right = next_links[left]
            first, second, merged = merges[entry // size]
            if symbols[left] != first or symbols[right] != second:
                continue
            symbols[left], symbols[right] = merged, _NO_SYMBOL
            prev_pos = prev_links[left]
            next_pos = next_links[right]
            next_links[left], prev_links[next_pos] = next_pos, left
            if (rank := ranks[symbols[prev_pos]].get(merged)) is not None:
                heappush(heap, rank * size + prev_pos)
            if (rank := ranks[merged].get(symbols[next_pos])) is not None:
                heappush(heap, rank * size + left)
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


class _WordCache(dict):
    """A per-task cache of packed token ids keyed by word, cleared when full.

    If ``split`` is given, any space-delimited segment can be looked up. Most segments are a
    single cached word, so they bypass the regex.
    """

    def __init__(
        self, encode: Callable[[str], bytes], split: Callable[[str], list[str]] | None
    ):
        super().__init__()
        self._encode, self._split = encode, split

    def __missing__(self, word: str) -> bytes:
        if (
            self._split
            and not word.isalpha()
            and (parts := self._split(word)) != [word]
        ):
            return b"".join([self[part] for part in parts])
        ids = self._encode(word)
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for token in spec["added_tokens"]:
        unsupported += [
            name
            for name in ("single_word", "lstrip", "rstrip", "normalized")
            if token.get(name)
        ]
    if model["type"] != "BPE":
        unsupported.append(f"{model['type']} model")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"{spec['decoder']['type']} decoder")
    if unsupported:
        raise ValueError(
            f"Unsupported tokenizer options: {', '.join(sorted(set(unsupported)))}."
        )


def _ranks_by_symbol(
    merges: list[tuple[int, int, int]], symbol_count: int
) -> list[dict[int, int]]:
    """Index merge ranks by left symbol, then right symbol. The last entry is for ``_NO_SYMBOL``."""
    ranks_by_left, empty = {}, {}
    for rank, (left, right, _) in enumerate(merges):
        ranks_by_left.setdefault(left, {})[right] = rank
    return [ranks_by_left.get(left, empty) for left in range(symbol_count + 1)]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise a code point from U+0100 up."""
    fallback_code_points = iter(range(256, 512))
    is_visible = [
        chr(byte).isprintable() and not chr(byte).isspace() for byte in range(256)
    ]
    return [
        chr(byte if is_visible[byte] else next(fallback_code_points))
        for byte in range(256)
    ]


def _token_bytes(
    vocabulary: dict[str, int], special_ids: dict[str, int], has_byte_decoder: bool
) -> pa.Array:
    char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
    id_to_bytes = {
        token_id: token.encode()
        for token, token_id in (vocabulary | special_ids).items()
    }
    if has_byte_decoder:
        regular_tokens = (token for token in vocabulary if token not in special_ids)
        id_to_bytes |= {
            vocabulary[token]: bytes(map(char_to_byte.get, token))
            for token in regular_tokens
        }
    return pa.array(
        [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
        pa.binary(),
    )


def _flatten_steps(spec: dict | None, children_key: str) -> list[dict]:
    if spec is None:
        return []
    if spec["type"] != "Sequence":
        return [spec]
    return [
        step
        for child in spec[children_key]
        for step in _flatten_steps(child, children_key)
    ]


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # The format lowercases each character independently, so sigma never takes its word-final form.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": pattern, "content": content}:
            compiled = regex.compile(
                pattern.get("Regex") or regex.escape(pattern["String"])
            )
            replacement = content.replace("\\", r"\\")
            return lambda text: compiled.sub(replacement, text, concurrent=False)
    raise ValueError(f"Unsupported normalizer: {step['type']}.")


def _word_pattern(pre_tokenizer: dict | None) -> str:
    match _flatten_steps(pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(
        "Unsupported pre-tokenizer: it must be ByteLevel, alone or after one Split."
    )

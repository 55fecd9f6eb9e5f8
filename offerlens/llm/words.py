"""Pre-tokenize texts at boundaries no token can span, so that each distinct word is tokenized only once."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHE_BYTES = 8 * 2**20
MAX_MODEL_BYTES = 256 * 2**20

_SPACE = ord(" ")
# Characters a tokenizer may merge with a following space: Unicode whitespace and SentencePiece's whitespace marker.
_SPACE_LIKE = [
    chr(code).encode()
    for code in range(0x3001)
    if chr(code).isspace() or chr(code) == "▁"
]


def read_model(model_path: str) -> bytes:
    """Read the tokenizer file at ``model_path``, resolving relative paths against ``$TOKENIZER_DIR``.

    The content is sent to the executors with the task, so only the driver needs the file.
    """
    path = Path(os.environ.get("TOKENIZER_DIR", ""), model_path)
    if path.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(
            f"{path} is too large for a tokenizer that every executor has to hold."
        )
    return path.read_bytes()


def find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the spaces that directly follow a word in UTF-8 ``data``."""
    space_offsets = np.flatnonzero((data[1:] == _SPACE) & (data[:-1] > _SPACE)) + 1
    after_multibyte = np.flatnonzero(data[space_offsets - 1] >= 0x80)
    prev_offsets = space_offsets[after_multibyte] - 1
    prev_bytes = sum(
        data.take(prev_offsets - i, mode="clip").astype(np.int32) << 8 * i
        for i in range(3)
    )
    space_like = [int.from_bytes(character, "big") for character in _SPACE_LIKE]
    return np.delete(
        space_offsets,
        after_multibyte[
            np.isin(prev_bytes, space_like) | np.isin(prev_bytes & 0xFFFF, space_like)
        ],
    )


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct offsets of all text boundaries and safe split points."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[find_safe_splits(data)] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """LFU cache for a batched ``encode`` function. Eviction keeps the most used words, up to ``capacity`` bytes."""

    def __init__(
        self, encode: Callable[[list[str]], pa.Array], capacity: int = CACHE_BYTES
    ):
        self._encode = encode
        self._capacity = capacity
        self._words = pa.array([], pa.large_string())
        self._results = encode([])
        self._uses = np.zeros(0, np.float32)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the result for each of ``words``, encoding only the cache misses."""
        dict_encoded = words.dictionary_encode()
        slots = self._slots_of(dict_encoded.dictionary)
        indices = dict_encoded.indices.to_numpy()
        self._uses[slots] += np.bincount(indices)
        results = self._results.take(slots).take(indices)
        if self._words.nbytes > 2 * self._capacity:
            self._forget_rare_words()
        # Growing the cache copies its arrays, and Arrow's allocator would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()
        return results

    def _slots_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache slot, inserting missing words. The hash table is built on the batch only."""
        batch_indices = pc.index_in(self._words, distinct_words)
        slots = np.full(len(distinct_words), -1)
        slots[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        new_words = distinct_words.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(new_words))
        self._results = pa.concat_arrays(
            [self._results, self._encode(new_words.to_pylist())]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._uses = np.pad(self._uses, (0, len(new_words)))
        return slots

    def _forget_rare_words(self) -> None:
        by_frequency = np.argsort(-self._uses, kind="stable")
        sizes = pc.binary_length(self._words).to_numpy()[by_frequency] + 8
        retained_slots = by_frequency[np.cumsum(sizes) <= self._capacity]
        # Decay the counts so that words from a new language can displace those from the previous one.
        self._words, self._results, self._uses = (
            self._words.take(retained_slots),
            self._results.take(retained_slots),
            self._uses[retained_slots] / 2,
        )

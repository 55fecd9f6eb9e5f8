"""SentencePiece text normalization that tracks the source offset of each normalized byte."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

SPACE_MARK = "▁"

_SPACE = ord(" ")
_MARK_BYTES = SPACE_MARK.encode()


class CharacterMap:
    """A model's precompiled normalization rules: a double-array trie followed by the replacement strings.

    User-defined ``symbols`` take precedence over all rules and are left unchanged.
    """

    def __init__(self, charsmap: bytes, symbols: Sequence[bytes] = ()):
        trie_bytes = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self._label = units & 0x800000FF
        self._ends_rule = (units >> 8 & 1).astype(bool)
        self._children = np.arange(len(units)) ^ (
            (units >> 10) << ((units & 0x200) >> 6)
        )
        self._value = units & 0x7FFFFFFF
        replacements = [
            charsmap[4 + trie_bytes :],
            *(symbol + b"\0" for symbol in symbols),
        ]
        self._replacements = np.frombuffer(b"".join(replacements), np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)
        self._symbols = dict(zip(symbols, accumulate(map(len, replacements))))
        symbol_pattern = b"|".join(
            map(re.escape, sorted(symbols, key=len, reverse=True))
        )
        self._symbol_ahead = re.compile(b"(?=(%b))" % symbol_pattern)

    def apply(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Apply the rules from left to right using longest-prefix matching.

        Returns the normalized bytes, their source offsets, and the length in source bytes of the leading spaces.
        """
        starts = np.flatnonzero(_is_character_start(data))
        match_lengths, replacement_offsets = self._longest_rules(data, starts)
        char_lengths = np.diff(starts, append=len(data))

        # Only a multi-character rule can overlap the start of a later match.
        is_active = np.ones(len(starts), bool)
        for i in np.flatnonzero(match_lengths > char_lengths):
            if is_active[i]:
                is_active[
                    i + 1 : np.searchsorted(starts, starts[i] + match_lengths[i])
                ] = False

        replacement_lengths = (
            self._terminators[np.searchsorted(self._terminators, replacement_offsets)]
            - replacement_offsets
        )
        lengths = (
            np.where(match_lengths > 0, replacement_lengths, char_lengths) * is_active
        )
        buffer_offsets = np.where(
            match_lengths > 0, len(data) + replacement_offsets, starts
        )
        indices = np.repeat(
            buffer_offsets - (np.cumsum(lengths) - lengths), lengths
        ) + np.arange(lengths.sum())
        buffer = np.concatenate([data, self._replacements])
        content_start = starts[
            is_active & ((lengths != 1) | (buffer[buffer_offsets] != _SPACE))
        ].min(initial=len(data))
        return (
            buffer[indices],
            np.repeat(starts, lengths).astype(np.int32),
            int(content_start),
        )

    def _longest_rules(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trie from all ``starts`` at once, returning match lengths and replacement offsets."""
        match_lengths, replacement_offsets = np.zeros((2, len(starts)), np.int64)
        candidates = np.arange(len(starts))
        nodes = np.zeros(len(starts), np.int64)
        depth = 0
        while len(candidates):
            index = starts[candidates] + depth
            byte = data.take(index, mode="clip")
            nodes = self._children[nodes] ^ byte
            has_transition = (
                (index < len(data))
                & (byte > 0)
                & (self._label.take(nodes, mode="clip") == byte)
            )
            candidates = candidates[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            is_terminal = self._ends_rule[nodes]
            match_lengths[candidates[is_terminal]] = depth
            replacement_offsets[candidates[is_terminal]] = self._value[
                self._children[nodes[is_terminal]]
            ]
        for match in (
            self._symbol_ahead.finditer(data.tobytes()) if self._symbols else ()
        ):
            index = np.searchsorted(starts, match.start())
            match_lengths[index], replacement_offsets[index] = (
                len(match[1]),
                self._symbols[match[1]],
            )
        return match_lengths, replacement_offsets


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's normalizer spec. ``character_map`` is None if the model has no normalization rules."""

    character_map: CharacterMap | None
    adds_prefix: bool
    squeezes_spaces: bool

    def apply(self, text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the normalized bytes, the source offset of each, and the source offset where the last one ends.

        The space mark is represented as a plain space. All bytes of a character or replacement share one offset.
        """
        data = np.frombuffer(text, np.uint8)
        end = len(text)
        if self.character_map:
            data, source_offsets, content_start = self.character_map.apply(data)
        else:
            source_offsets = _character_starts(data)
            content_start = len(text) - len(text.lstrip(b" "))
        if self.squeezes_spaces:
            is_space = data == _SPACE
            keep_mask = ~(is_space & np.append(True, is_space)[:-1])
            data = data[keep_mask]
            source_offsets = source_offsets[keep_mask]
        if self.adds_prefix and text:
            prefix_offset = content_start if self.squeezes_spaces else 0
            data = np.append(np.uint8(_SPACE), data)
            source_offsets = np.append(np.int32(prefix_offset), source_offsets)
        if _MARK_BYTES in data.tobytes():
            data, source_offsets = _replace_space_marks(data, source_offsets)
        if self.squeezes_spaces and (
            trimmed_len := len(data.tobytes().rstrip(b" "))
        ) < len(data):
            data, source_offsets, end = (
                data[:trimmed_len],
                source_offsets[:trimmed_len],
                int(source_offsets[trimmed_len]),
            )
        return data, source_offsets, end


def _is_character_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _character_starts(data: np.ndarray) -> np.ndarray:
    """Return the start offset of the UTF-8 character that each byte belongs to."""
    return np.maximum.accumulate(
        np.arange(len(data), dtype=np.int32) * _is_character_start(data)
    )


def _replace_space_marks(
    data: np.ndarray, source_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace literal space marks with spaces, since the model can't distinguish them from escaped spaces."""
    first, second, third = _MARK_BYTES
    mark_starts = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    replaced = np.frombuffer(data.tobytes().replace(_MARK_BYTES, b" "), np.uint8)
    return replaced, np.delete(
        source_offsets, np.concatenate([mark_starts + 1, mark_starts + 2])
    )

"""Counting tokens in Arrow batches. Only the lengths leave Python, never the ids."""

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from offerlens.llm.columns import sanitize_utf8
from offerlens.llm.pieces import piece_model
from offerlens.llm.words import (
    WordCache,
    read_model,
    find_safe_splits,
    find_word_boundaries,
)
from offerlens.llm.workers import (
    BATCH_BYTES,
    texts_to_buffer,
    buffer_to_texts,
    balanced_ranges,
    ship_library,
)

# A tokenizer that counts this text differently in parts has tokens or prefixes that depend on the cuts.
_SPLIT_PROBE_TEXT = (
    "It's one of the  best , isn't it ?\n\n In 20 24 : naïve ́x   ΟΔΟΣ 東京 \t end . "
)


def count_tokens(
    docs: DataFrame, model: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_tokens``, the length of ``text`` under a ``.json`` tokenizer or a SentencePiece ``.model``.

    The count is the tokenizer library's own, without added special tokens, truncation or padding. Texts are
    encoded in batches of about ``batch_bytes``, and a longer text is spread over several batches by cutting it
    between a word and the next space. A tokenizer for which such cuts aren't safe gets whole texts.

    Null and empty texts have 0 tokens. Each row is counted by itself, so null ids and repeated rows pass
    through. Other columns stay, except that an existing ``n_tokens`` is replaced. No rows give no rows.
    """
    ship_library(docs.sparkSession)
    content = read_model(model)
    load = (
        _build_sentencepiece_counter
        if model.endswith(".model")
        else _build_json_counter
    )

    @arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(load(content)(texts, batch_bytes))

    return docs.withColumn("n_tokens", token_count(sanitize_utf8()))


TokenCounter = Callable[[pa.Array, int], np.ndarray]


@lru_cache(maxsize=1)
def _build_json_counter(content: bytes) -> TokenCounter:
    # A task has one core, but the library would start a thread for each core of the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def lengths(texts: list[str]) -> pa.Array:
        # An encoding takes about a kilobyte even for one word, so only some thousands are held at a time.
        groups = (texts[start : start + 4096] for start in range(0, len(texts), 4096))
        encoded = (
            tokenizer.encode_batch_fast(group, add_special_tokens=False)
            for group in groups
        )
        return pa.array(
            [len(encoding) for encodings in encoded for encoding in encodings],
            pa.int64(),
        )

    memo = WordCache(lengths)
    whole, in_parts = (
        _count_batch_tokens(pa.array([_SPLIT_PROBE_TEXT]), memo, cut, BATCH_BYTES)[0]
        for cut in (False, True)
    )
    return lambda texts, batch_bytes: _count_batch_tokens(
        texts, memo, whole == in_parts, batch_bytes
    )


def _build_sentencepiece_counter(content: bytes) -> TokenCounter:
    model = piece_model(content)

    def lengths(words: pa.Array) -> pa.Array:
        return pc.list_value_length(model.pieces_of(words))

    def count(texts: pa.Array, batch_bytes: int) -> np.ndarray:
        normalized = [
            model.normalizer.apply(text)[0].tobytes()
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return _count_batch_tokens(
            pa.array(normalized, pa.large_binary()),
            lengths,
            model.splits_at_spaces,
            batch_bytes,
        )

    return count


def _count_batch_tokens(
    texts: pa.Array,
    lengths: Callable[[pa.Array], pa.Array],
    may_cut: bool,
    batch_bytes: int,
) -> np.ndarray:
    """The tokens of each text, as the sum over its parts and each part as the sum over its words."""
    data, text_edges = texts_to_buffer(texts)
    part_edges = np.union1d(
        text_edges,
        (
            _find_long_text_splits(data, text_edges, batch_bytes)
            if may_cut
            else text_edges
        ),
    )
    tokens_before = np.zeros(len(part_edges), np.int64)
    for first, last in balanced_ranges(part_edges, batch_bytes):
        batch = data[part_edges[first] : part_edges[last]]
        edges = part_edges[first : last + 1] - part_edges[first]
        words = find_word_boundaries(batch, edges) if may_cut else edges
        running = np.cumsum(
            lengths(buffer_to_texts(batch, words)).to_numpy(), dtype=np.int64
        )
        tokens_before[first + 1 : last + 1] = (
            tokens_before[first] + running[np.searchsorted(words, edges[1:]) - 1]
        )
    return np.diff(tokens_before[np.searchsorted(part_edges, text_edges)])


def _find_long_text_splits(
    data: np.ndarray, edges: np.ndarray, batch_bytes: int
) -> np.ndarray:
    """In texts longer than half a batch, the first safe cut after every half batch."""
    step = max(batch_bytes // 2, 8)
    cuts = []
    for text in np.flatnonzero(np.diff(edges) > step):
        for start in range(edges[text] + step, edges[text + 1], step):
            found = find_safe_splits(data[start : min(start + step, edges[text + 1])])
            # The window may begin inside a character, which hides what precedes its first three bytes.
            cuts.extend(start + found[found >= 3][:1])
    return np.array(cuts, np.int64)

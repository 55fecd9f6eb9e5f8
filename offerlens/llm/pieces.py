"""SentencePiece encoding and decoding, with source byte offsets for every encoded piece.

Text is normalized here to track the source offset of each normalized byte, so the ``sentencepiece`` library
only performs segmentation. The pieces cover the normalized text without gaps or overlap, so mapping their
cumulative byte lengths through the source offsets gives their spans in the original text.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from offerlens.llm.columns import sanitize_utf8
from offerlens.llm.normalizer import SPACE_MARK, CharacterMap, Normalizer
from offerlens.llm.words import WordCache, read_model, find_word_boundaries
from offerlens.llm.workers import (
    BATCH_BYTES,
    texts_to_buffer,
    buffer_to_texts,
    balanced_ranges,
    ship_library,
)


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    add_bos: bool = False,
    add_eos: bool = False,
    decode: bool = False,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Tokenize ``text``, returning ``doc_id``, the piece ``ids``, and UTF-8 byte offsets ``starts`` and ``ends``.

    Spans are contiguous and don't overlap. If one character or normalization rule produces several pieces, the
    last gets the full span and the others get empty spans, as do the BOS and EOS tokens. With ``decode``, a
    ``decoded`` column holds the decoded ids, which avoids a second round trip to Python.

    Null and empty texts produce only the requested BOS and EOS tokens. Texts are never truncated, and memory use
    is proportional to text length. Rows are encoded independently, so null ids and duplicate rows are preserved.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    ship_library(docs.sparkSession)
    content = read_model(model_path)
    column_names = ["doc_id", "ids", "starts", "ends", *["decoded"] * decode]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(content)
        for batch in batches:
            for start, stop in balanced_ranges(
                texts_to_buffer(batch["text"])[1], batch_bytes
            ):
                ids, starts, ends = model.encode(
                    batch["text"][start:stop], add_bos, add_eos
                )
                decoded = [model.decode(ids)] if decode else []
                yield pa.record_batch(
                    [batch["doc_id"][start:stop], ids, starts, ends, *decoded],
                    column_names,
                )

    column_types = [
        docs.select("doc_id").dtypes[0][1],
        "array<int>",
        "array<int>",
        "array<int>",
        "string",
    ]
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in zip(column_names, column_types)
    )
    return docs.select("doc_id", sanitize_utf8().alias("text")).mapInArrow(
        encode_batches, schema
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, replacing any existing column of that name.

    An empty array decodes to an empty string. The result is null if ``ids`` is null or contains a null or
    out-of-range id.
    """
    ship_library(df.sparkSession)
    content = read_model(model_path)

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return piece_model(content).decode(ids)

    return df.withColumn("decoded", decode_udf("ids"))


class PieceModel:
    """A SentencePiece model loaded in a worker process."""

    def __init__(self, content: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(content)
        spec = model.normalizer_spec
        if model.trainer_spec.treat_whitespace_as_suffix or not spec.escape_whitespaces:
            raise ValueError("Models with suffix or unescaped spaces aren't supported.")

        symbols = [
            piece.piece.encode()
            for piece in model.pieces
            if piece.type == piece.USER_DEFINED
        ]
        character_map = (
            CharacterMap(spec.precompiled_charsmap, symbols)
            if spec.precompiled_charsmap
            else None
        )
        self.normalizer = Normalizer(
            character_map, spec.add_dummy_prefix, spec.remove_extra_whitespaces
        )
        self.splits_at_spaces = not any(
            SPACE_MARK in piece.piece.lstrip(SPACE_MARK) for piece in model.pieces
        )
        self._widths = np.array(
            [
                1 if piece.type == piece.BYTE else _piece_byte_length(piece.piece)
                for piece in model.pieces
            ]
        )
        self._library = SentencePieceProcessor(model_proto=content)

        (
            spec.precompiled_charsmap,
            spec.add_dummy_prefix,
            spec.remove_extra_whitespaces,
        ) = (b"", False, False)
        self._segmenter = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.pieces_of = WordCache(self._segment)

    def _segment(self, words: list[str]) -> pa.Array:
        """Segment normalized words into pieces, each packed into an int64 as ``byte_length << 32 | id``."""
        encoded = pa.array(
            self._segmenter.encode(words, num_threads=1) if words else [],
            pa.list_(pa.int64()),
        )
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()
        lengths = self._widths[ids]
        # An unknown piece takes the byte length of the text it replaces.
        for i in np.unique(
            np.searchsorted(
                offsets, np.flatnonzero(ids == self._library.unk_id()), "right"
            )
            - 1
        ):
            lengths[offsets[i] : offsets[i + 1]] = list(
                map(_piece_byte_length, self._segmenter.encode_as_pieces(words[i]))
            )
        return pa.ListArray.from_arrays(encoded.offsets, lengths << 32 | ids)

    def encode(self, texts: pa.Array, add_bos: bool, add_eos: bool) -> list[pa.Array]:
        """Return the piece ids, start offsets and end offsets for a non-empty batch of texts."""
        normalized, source_offsets, text_ends = zip(
            *map(self.normalizer.apply, texts.cast(pa.large_binary()).to_pylist())
        )
        text_offsets = np.cumsum([0, *map(len, normalized)])
        data = np.concatenate(normalized)
        source_offsets = np.concatenate(source_offsets)
        text_ends = np.array(text_ends)

        word_offsets = (
            find_word_boundaries(data, text_offsets)
            if self.splits_at_spaces
            else text_offsets
        )
        packed = (
            self.pieces_of(buffer_to_texts(data, word_offsets)).flatten().to_numpy()
        )
        ids = packed.astype(np.int32)
        lengths = packed >> 32
        piece_offsets = np.cumsum(lengths) - lengths
        list_offsets = np.searchsorted(piece_offsets, text_offsets)

        starts = source_offsets[piece_offsets]
        ends = np.roll(starts, -1)
        has_pieces = np.diff(list_offsets) > 0
        ends[list_offsets[1:][has_pieces] - 1] = text_ends[has_pieces]

        columns = [ids, starts, ends]
        if add_eos:
            special_token = self._library.eos_id(), text_ends, text_ends
            columns = [
                np.insert(column, list_offsets[1:], value)
                for column, value in zip(columns, special_token)
            ]
            list_offsets = list_offsets + np.arange(len(list_offsets))
        if add_bos:
            special_token = self._library.bos_id(), 0, 0
            columns = [
                np.insert(column, list_offsets[:-1], value)
                for column, value in zip(columns, special_token)
            ]
            list_offsets = list_offsets + np.arange(len(list_offsets))
        return [
            pa.ListArray.from_arrays(list_offsets.astype(np.int32), column)
            for column in columns
        ]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text, returning null if the list is null or contains an invalid id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_pylist()])
        is_valid = np.array(ids.is_valid())
        is_valid[
            np.searchsorted(
                offsets,
                np.flatnonzero((flat_ids < 0) | (flat_ids >= len(self._widths))),
                "right",
            )
            - 1
        ] = False
        spans = zip(offsets, offsets[1:], is_valid)
        return pa.array(
            [
                self._library.decode(flat_ids[start:end].tolist()) if valid else None
                for start, end, valid in spans
            ],
            pa.string(),
        )


@lru_cache(maxsize=1)
def piece_model(content: bytes) -> PieceModel:
    """Load a model from its serialized bytes, caching it per process."""
    return PieceModel(content)


def _piece_byte_length(piece: str) -> int:
    return len(piece.replace(SPACE_MARK, " ").encode())

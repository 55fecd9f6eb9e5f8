"""Test token IDs, byte spans and counts against the tokenizer libraries' output on unsplit texts."""

import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer, normalizers

from offerlens.llm import jobs
from offerlens.llm.pieces import PieceModel, decode_pieces, encode_pieces
from offerlens.llm.token_counts import count_tokens
from offerlens.llm.words import WordCache, read_model
from tests.builders import make_df, read_rows
from tests.comparison import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    get_executed_plan,
    random_text,
)

FRAGMENTS = [
    " ",
    " ",
    "the",
    "A",
    "7",
    "\n",
    "\t",
    "\0",
    "▁",
    " ",
    "​",
    "́",
    "e",
    "ﬁ",
    "㍿",
    "´",
    "ｶ",
    "ﾞ",
]
FRAGMENTS += ["ᄒ", "ᅡ", "ᆫ", "🦩", "�"]

# User-defined symbols that NFKC normalization would change. Some overlap, and one is a prefix of another.
SYMBOLS = ["ﬁ7", "ﬁ7ｶ", "7ｶﾞ", "㍿"]
FRAGMENTS += SYMBOLS


def variant(name: str) -> bytes:
    """Serialize the original model or an NFKC variant, optionally without byte fallback or with user-defined symbols."""
    model = sentencepiece_model_pb2.ModelProto.FromString(read_model(jobs.PIECE_MODEL))
    if name != "given":
        charsmap_path = (
            Path(sentencepiece.__file__).parent / "package_data" / "nmt_nfkc.bin"
        )
        model.normalizer_spec.precompiled_charsmap = charsmap_path.read_bytes()
        model.normalizer_spec.remove_extra_whitespaces = name != "mapped"
    if name == "unknowns":
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    if name == "symbols":
        for symbol in SYMBOLS:
            model.pieces.add(piece=symbol, type="USER_DEFINED")
    return model.SerializeToString()


@pytest.fixture(
    scope="module", params=["given", "mapped", "squeezed", "unknowns", "symbols"]
)
def models(request):
    model_bytes = variant(request.param)
    return PieceModel(model_bytes), SentencePieceProcessor(model_proto=model_bytes)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_model(jobs.PIECE_MODEL))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_ids_and_byte_spans_match_sentencepiece(models, texts):
    piece_model, reference_model = models
    columns = (
        column.to_pylist()
        for column in piece_model.encode(pa.array(texts), add_bos=False, add_eos=False)
    )
    for text, ids, starts, ends in zip(texts, *columns, strict=True):
        expected = [
            (piece.id, piece.begin, piece.end)
            for piece in reference_model.encode_as_proto(text).pieces
        ]
        assert list(zip(ids, starts, ends)) == expected


def test_encodes_and_decodes_edge_case_and_long_texts(library):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 100_000), "x" * 20_000]
    encoded_df = encode_pieces(
        documents(texts), jobs.PIECE_MODEL, add_bos=True, add_eos=True, batch_bytes=64
    )
    for row in decode_pieces(encoded_df, jobs.PIECE_MODEL).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode(text, add_bos=True, add_eos=True)
        assert row.decoded == library.decode(row.ids)
        assert [0, *row.ends] == [*row.starts, len(text.encode())]


def test_invalid_token_ids_decode_to_null():
    id_lists = [None, [], [264, None], [32_000], [-1], [264, 2]]
    decoded_df = decode_pieces(
        make_df("ids ARRAY<INT>, decoded INT", [{"ids": ids} for ids in id_lists]),
        jobs.PIECE_MODEL,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        None,
        "",
        None,
        None,
        None,
        "a",
    ]


def test_round_trip_job_digests_match_sentencepiece(spark, tiny_dir, library):
    def build_expected_row(doc_id, text, **_):
        ids = library.encode(text, add_eos=True)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), library.decode(ids))
        )
        return doc_id, len(ids), *digests, len(text.encode())

    expected = sorted(
        build_expected_row(**row) for row in read_rows(tiny_dir, "documents")
    )
    assert collect_sorted(jobs.piece_round_trip(spark, tiny_dir)) == expected


def get_reference_token_counts(model: str, texts: list) -> list[int]:
    if model.endswith(".model"):
        return list(
            map(
                len,
                SentencePieceProcessor(model_proto=read_model(model)).encode(
                    [t or "" for t in texts]
                ),
            )
        )
    tokenizer = Tokenizer.from_buffer(read_model(model))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("batch_bytes", [40, 2**20])
@pytest.mark.parametrize(
    "model", [jobs.WORD_MODEL, "byte_bpe_50k.json", jobs.PIECE_MODEL]
)
def test_token_counts_match_reference_regardless_of_chunk_boundaries(
    model, batch_bytes
):
    mixed_texts = [f"{a}{b} {b}{a}  {a} " * 3 for a in FRAGMENTS for b in FRAGMENTS]
    texts = [
        *EDGE_CASE_TEXTS,
        *mixed_texts,
        "".join(mixed_texts),
        random_text(1, 10 * batch_bytes // 40),
        "x" * 5000,
        None,
    ]
    counts_df = count_tokens(documents(texts), model, batch_bytes)
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == list(
        enumerate(get_reference_token_counts(model, texts))
    )


def test_text_is_not_chunked_for_tokenizer_with_prepend_normalizer(tmp_path):
    tokenizer = Tokenizer.from_buffer(read_model("byte_bpe_50k.json"))
    model_path = str(tmp_path / "marked.json")
    tokenizer.normalizer = normalizers.Prepend("^")
    tokenizer.save(model_path)
    texts = [random_text(1, 100), "", "a b"]
    assert [
        row.n_tokens for row in count_tokens(documents(texts), model_path, 40).collect()
    ] == get_reference_token_counts(model_path, texts)


def test_token_counts_job_flags_texts_over_limit(spark, tmp_path):
    documents(["a " * 2048, "a " * 2049, None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    counts_df = jobs.token_counts(spark, str(tmp_path))
    assert collect_sorted(counts_df) == [
        (0, 4096, 2048, False),
        (1, 4098, 2049, True),
        (2, 0, 0, False),
    ]
    assert (
        "Exchange" not in get_executed_plan(counts_df)
        and get_executed_plan(counts_df).count("token_count(") == 1
    )


def test_word_cache_evicts_rare_words_and_retains_frequent_words():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int64())

    cache = WordCache(compute_lengths, capacity=100)
    for batch in [*range(20), 0]:
        words = ["the", "the", "the", *(f"rare{batch}-{i}" for i in range(30))]
        assert cache(pa.array(words, pa.large_string())).to_pylist() == list(
            map(len, words)
        )
    assert cache_misses.count("the") == 1 and cache_misses.count("rare0-29") == 2


def test_tokenization_preserves_edge_case_rows():
    docs = make_edge_case_documents()
    assert collect_sorted(
        count_tokens(docs, jobs.WORD_MODEL).drop("n_tokens")
    ) == collect_sorted(docs.drop("n_tokens"))
    counts = collect_sorted(count_tokens(docs, jobs.PIECE_MODEL), "doc_id", "n_tokens")
    assert (
        collect_sorted(
            encode_pieces(docs, jobs.PIECE_MODEL).select("doc_id", size("ids"))
        )
        == counts
    )
    assert count_tokens(documents([]), jobs.WORD_MODEL).collect() == []
    assert encode_pieces(documents([]), jobs.PIECE_MODEL, decode=True).collect() == []

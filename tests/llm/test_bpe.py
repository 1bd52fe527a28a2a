import hashlib
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from cobiota.llm import bpe, queries
from cobiota.llm.bpe import (
    split_content_defined_chunks,
    decode_documents,
    encode_documents,
)
from cobiota.llm.codec import Chunk, Codec
from tests.helpers import assert_same_rows, make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose

FRAGMENTS = [
    *"the then ab aab b 's 'll 12 ... ΑΣ İ e ́ 🦠 漢 <|endoftext|> <|startoftext|> <|".split(),
    *[" "] * 8,
    *["\n", "\t", "\r\n", " ", " ", "\x1f", "\x85"],
]


def make_cross_space_tokenizer():
    """Build a custom tokenizer whose merges span spaces, unlike those of the public tokenizers."""
    merges = [
        ("b", " "),
        (" ", "a"),
        ("a", "b"),
        ("b ", "a"),
        (" ", " "),
        ("t", "h"),
        ("th", "e"),
        ("the", " "),
    ]
    tokens = ["?", *"ab the", *map("".join, merges)]
    return Tokenizer(
        BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            merges,
            unk_token="?",
        )
    )


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json", None])
def library_and_codec(request, vocabularies):
    tokenizer = (
        Tokenizer.from_file(str(vocabularies / request.param))
        if request.param
        else make_cross_space_tokenizer()
    )
    return tokenizer, Codec(tokenizer.to_str())


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_digests_match_reference_tokenizer(spark, medium_dir, table):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    docs = table("documents")
    encodings = tokenizer.encode_batch(
        [doc["text"] for doc in docs], add_special_tokens=False
    )
    expected = [
        (
            doc["doc_id"],
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, False)),
        )
        for doc, ids in zip(docs, (encoding.ids for encoding in encodings))
    ]
    assert_same_rows(queries.token_digests(spark, medium_dir), expected)


@settings(deadline=None, derandomize=True, max_examples=150)
@given(
    parts=st.lists(st.sampled_from(FRAGMENTS), min_size=120, max_size=200),
    step=st.integers(20, 130),
)
@example(parts=["the", "\n", "\n", "<|endoftext|>", " b"] * 30, step=100)
def test_stitch_repairs_arbitrary_chunk_boundaries(library_and_codec, parts, step):
    (tokenizer, codec), text = library_and_codec, "".join(parts)
    chunks = [
        text[start:end].encode()
        for start, end in pairwise(
            [*range(0, max(len(text) - step, 1), step), len(text)]
        )
    ]
    stitched = codec.stitch([list(map(Chunk, chunks, codec.encode(chunks)))])
    assert codec.unpack(stitched).to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids
    ]


def test_content_defined_chunking_is_shift_resistant():
    passage = prose("passage", 3000)
    texts = [passage, f"{prose('before', 77)} {passage} after", ""]
    original, shifted, _ = chunked = split_content_defined_chunks(pa.array(texts), 256)
    assert ["".join(chunk.decode() for chunk in chunks) for chunks in chunked] == texts
    assert len(set(original) - set(shifted)) <= 4 < 40 < len(original)


def test_duplicate_chunks_are_encoded_once(spark, monkeypatch):
    encoded_bytes = spark.sparkContext.accumulator(0)
    passage = prose("passage", 5000)

    class CountingCodec(Codec):
        def encode(self, texts):
            encoded_bytes.add(sum(map(len, texts)))
            return super().encode(texts)

    monkeypatch.setattr(bpe, "Codec", CountingCodec)
    docs_df = make_documents_df(
        spark, [(doc_id, f"intro{doc_id} {passage}") for doc_id in range(40)]
    ).repartition(4)
    assert len(encode_documents(docs_df, queries.tokenizer_file()).collect()) == 40
    assert len(passage) < encoded_bytes.value < 0.2 * 40 * len(passage)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer_on_edge_cases(
    spark, vocabularies, name
):
    tokenizer_path = str(vocabularies / name)
    rows = [*EDGE_CASE_ROWS, (1, "漢字" * 500), (2, "a <|endoftext|> b " * 200)]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    encoded_rows = encode_documents(
        make_documents_df(spark, rows), tokenizer_path, chunk_bytes=256
    ).collect()
    assert_same_rows(encoded_rows, expected)
    decoded_df = decode_documents(
        make_df(spark, "doc_id bigint, ids array<int>", [*encoded_rows, (3, None)]),
        tokenizer_path,
    )
    assert_same_rows(
        decoded_df,
        [
            *((doc_id, tokenizer.decode(ids, False)) for doc_id, ids in expected),
            (3, ""),
        ],
    )


def test_empty_table(spark):
    assert (
        collect_sorted_rows(
            encode_documents(make_documents_df(spark, []), queries.tokenizer_file())
        )
        == []
    )

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from corpusml.llm import jobs, tokens
from corpusml.llm.token_counts import count_tokens
from corpusml.llm.token_store import Shard, TokenStore
from corpusml.llm.tokens import TOKEN_DTYPE, Encoder
from corpusml.llm.wavelet import WaveletMatrix
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    token_ids,
    vocabulary_path,
)

EOS_TOKEN_ID = 2


def encode_texts(encoder: Encoder, texts: list[str | None]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), EOS_TOKEN_ID)
    return [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_matches_reference_tokenizer_after_cache_eviction(
    vocabulary, monkeypatch
):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 40)
    encoder = Encoder.from_file(vocabulary_path(vocabulary))
    for seed in range(3):
        texts = [*EDGE_CASE_TEXTS, generate_text(seed, 300)]
        assert encode_texts(encoder, texts) == [
            [*token_ids(text, vocabulary), EOS_TOKEN_ID] for text in texts
        ]


@settings(deadline=None)
@given(st.lists(st.text() | st.text("aΣ'sé́ \n\x01\x1c .1"), min_size=1, max_size=5))
def test_per_word_encoding_matches_reference_tokenizer(texts):
    assert encode_texts(Encoder.from_file(), texts) == [
        [*token_ids(text), EOS_TOKEN_ID] for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("sStThHeİ.,;:!?' "), min_size=1, max_size=5))
def test_encoding_matches_reference_for_mixed_case_and_trailing_punctuation(texts):
    assert encode_texts(Encoder.from_file(), texts) == [
        [*token_ids(text), EOS_TOKEN_ID] for text in texts
    ]


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.BertPreTokenizer()
        ),
        lambda tokenizer: tokenizer.add_tokens(["etc."]),
    ],
    ids=["cased", "punctuation kept on", "punctuation split up", "plain added token"],
)
def test_encoding_matches_reference_for_custom_tokenizer_configs(change):
    tokenizer = Tokenizer.from_file(vocabulary_path(tokens.DEFAULT_VOCABULARY))
    change(tokenizer)
    text = "Plain words, Loud WORDS?! and so on, etc."
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert encode_texts(Encoder(tokenizer.to_str()), [text]) == [
        [*expected, EOS_TOKEN_ID]
    ]


@pytest.mark.parametrize(
    ("length", "n_distinct"),
    [(1, 1), (9, 1), (511, 2), (512, 3), (4096, 256), (3000, 70_000)],
)
def test_wavelet_matrix_queries_match_numpy(length, n_distinct):
    ids = (
        np.random.default_rng(length)
        .integers(0, n_distinct, length)
        .astype(TOKEN_DTYPE)
    )
    shard = Shard(pa.array([7]), np.array([0, length]), WaveletMatrix.build(ids))
    matrix = Shard.from_bytes(shard.to_bytes()).tokens
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token_id in (int(ids[0]), int(ids[-1]), int(ids.max()), n_distinct):
        assert matrix.rank(token_id, np.arange(length + 1)).tolist() == [
            0,
            *np.cumsum(ids == token_id),
        ]
        assert (
            matrix.locate(token_id).tolist() == np.flatnonzero(ids == token_id).tolist()
        )


def test_rejects_corrupted_shard():
    ids = np.arange(1000, dtype=TOKEN_DTYPE)
    shard_bytes = bytearray(
        Shard(pa.array([1]), np.array([0, 1000]), WaveletMatrix.build(ids)).to_bytes()
    )
    shard_bytes[-10] ^= 1
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(bytes(shard_bytes))


def test_token_store_round_trip_and_queries(spark, tmp_path, many_partitions):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(seed, 60) for seed in range(1, 60)),
    ]
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    path = str(tmp_path / "a store")
    TokenStore.write(
        documents(spark, reversed(rows)),
        path,
        Encoder.from_file(),
        EOS_TOKEN_ID,
        shard_tokens=700,
    )
    store = TokenStore(spark, path)

    ids = [[*token_ids(text), EOS_TOKEN_ID] for _, text in rows]
    stored_rows = sorted(store.documents().collect(), key=lambda row: row.start)
    assert [
        (row.doc_id, np.frombuffer(row.ids, TOKEN_DTYPE).tolist())
        for row in stored_rows
    ] == [
        (doc_id, doc_tokens) for (doc_id, _), doc_tokens in zip(rows, ids, strict=True)
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(map(len, ids))
    )
    assert store.manifest.where("n_tokens > 700 AND n_documents > 1").isEmpty()

    stream = [
        (token, row[0], offset)
        for row, doc_tokens in zip(rows, ids, strict=True)
        for offset, token in enumerate(doc_tokens)
    ]
    token_rows = [(position, *entry) for position, entry in enumerate(stream)]
    assert (
        sorted(
            store.tokens_between(len(token_rows) - 1500, len(token_rows) + 5).collect()
        )
        == token_rows[-1500:]
    )
    query_token = ids[-1][0]
    matches = [
        (position, doc_id, offset)
        for position, token, doc_id, offset in token_rows
        if token == query_token
    ]
    assert sorted(store.occurrences(query_token).collect()) == matches
    assert dict(store.counts([query_token, 10**6]).collect()) == {
        query_token: len(matches),
        10**6: 0,
    }


def test_empty_store_is_readable_and_rejects_overwrite(spark, tmp_path):
    write_args = (
        documents(spark, []),
        str(tmp_path / "store"),
        Encoder.from_file(),
        EOS_TOKEN_ID,
    )
    assert TokenStore.write(*write_args).documents().count() == 0
    with pytest.raises(FileExistsError):
        TokenStore.write(*write_args)


def test_stored_tokens_report(spark, small_data):
    expected, start = [], 0
    for doc_id, text in sorted(
        jobs.read(spark, small_data, "documents").select("doc_id", "text").collect()
    ):
        ids = np.array([*token_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(jobs.stored_tokens(spark, small_data).collect()) == expected


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u4", 10**6)]
)
def test_count_tokens_handles_documents_spanning_blocks(
    spark, tmp_path, many_partitions, dtype, block_tokens
):
    # A misaligned read (odd byte offset) would mistake 512 followed by 256 for the EOS token.
    files = {
        "a.bin": [
            [EOS_TOKEN_ID],
            [EOS_TOKEN_ID],
            [512, 256, EOS_TOKEN_ID],
            [512, 256, EOS_TOKEN_ID],
            [9] * 150 + [EOS_TOKEN_ID],
            [1, 1],
        ],
        "b.bin": [],
        "c.bin": [[5] * 30],
        "d d.bin": [[3] * 6 + [EOS_TOKEN_ID], [4] * 6 + [EOS_TOKEN_ID]],
    }
    expected = []
    for name, docs in files.items():
        np.array([token for ids in docs for token in ids], dtype).tofile(
            tmp_path / name
        )
        offsets = accumulate(map(len, docs), initial=0)
        expected += [
            (name[-5:], offset, len(ids), ids[-1] == EOS_TOKEN_ID)
            for ids, offset in zip(docs, offsets, strict=False)
        ]
    actual = sorted(
        count_tokens(spark, str(tmp_path), EOS_TOKEN_ID, dtype, block_tokens).collect()
    )
    assert [row.doc_index for row in actual] == list(range(len(expected)))
    assert [
        (row.file[-5:], row.start, row.n_tokens, row.terminated) for row in actual
    ] == expected


def test_count_tokens_accepts_empty_directory_and_rejects_truncated_file(
    spark, tmp_path
):
    assert count_tokens(spark, str(tmp_path), EOS_TOKEN_ID).count() == 0
    (tmp_path / "torn.bin").write_bytes(b"\x01\x00\x02")
    with pytest.raises(Exception, match="does not hold whole ids"):
        count_tokens(spark, str(tmp_path), EOS_TOKEN_ID)

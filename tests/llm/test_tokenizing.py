"""Test token counts and byte-level BPE against the reference libraries, tokenizers and tiktoken."""

import hashlib
import random
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, to_ragged, with_clashing_columns
from tillworks.llm import byte_bpe, queries
from tillworks.llm.kernels.perfect_hash import PerfectHash
from tillworks.llm.kernels.word_memo import WordMemo
from tillworks.llm.queries import get_tokenizer_path
from tillworks.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_pretokens,
)
from tillworks.llm.token_ids import load_tokenizer

FRAGMENTS = [
    *" \n\t.,!?;:'  　\u0085  \x1f́",
    "  ",
    "'s",
    "the",
    "É",
    "42",
    "<|endoftext|>",
]
TRICKY_TEXTS = st.lists(
    st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(exclude_categories=["Cs"]),
        max_size=25,
    ).map("".join),
    min_size=1,
)
EDGE_CASE_ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, prose(random.Random(6), 100_000)]),
    (None, "no id"),
    (4, "one"),
]


@pytest.fixture(scope="module")
def ranks_path():
    return get_tokenizer_path(queries.MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def encoding(ranks_path):
    ranks = byte_bpe.read_ranks(ranks_path)
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(ranks_path):
    return byte_bpe.Codec(byte_bpe.read_ranks(ranks_path))


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def tokenizer_and_counter(request):
    tokenizer = load_tokenizer(get_tokenizer_path(request.param))
    return tokenizer, TokenCounter(tokenizer)


def reference_token_count(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(deadline=None, max_examples=200)
@given(texts=TRICKY_TEXTS)
def test_token_counts_match_reference(tokenizer_and_counter, texts):
    tokenizer, counter = tokenizer_and_counter
    assert counter.count(pa.array(texts)).to_pylist() == [
        reference_token_count(tokenizer, text) for text in texts
    ]


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token():
    vocabulary = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    assert find_single_token_pretokens(tokenizer) == set(vocabulary) - {"abc"}
    assert TokenCounter(tokenizer).count(pa.array(["abc bc"])).to_pylist() == [3]


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    Tokenizer(models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")])).save(
        str(tmp_path / "joined.json")
    )
    with pytest.raises(ValueError, match="across words"):
        load_tokenizer(tmp_path / "joined.json")


def test_full_memo_evicts_words_but_returns_all_values():
    memo = WordMemo(pa.binary(), capacity=4)
    miss_counts = []
    for text in (b"a b b", b"a b c d e f", b"a b c"):
        values, _ = memo.look_up(
            to_ragged([text]), lambda chunks: miss_counts.append(len(chunks)) or chunks
        )
        assert b"".join(values.to_pylist()) == text
    assert miss_counts == [2, 4, 1]


def test_sample_token_counts_match_reference(spark, sample, sample_texts):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.WORD_TOKENIZER)))
    counts = {
        doc_id: reference_token_count(tokenizer, text)
        for doc_id, text in sample_texts.items()
    }
    expected = [
        (doc_id, len(sample_texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in counts.items()
    ]
    assert sorted(queries.token_counts(spark, sample("sf0.001")).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_count_tokens_handles_edge_case_rows(documents, rows):
    path = get_tokenizer_path(queries.WORD_TOKENIZER)
    tokenizer = Tokenizer.from_file(str(path))
    counts_df = count_tokens(with_clashing_columns(documents(rows)), path)
    expected = [
        (doc_id, reference_token_count(tokenizer, text), "mine")
        for doc_id, text in rows
    ]
    assert counts_df.select("doc_id", "n_tokens", "count").collect() == expected


@given(
    st.sets(st.binary(max_size=20), min_size=1, max_size=200),
    st.lists(st.binary(max_size=20)),
)
def test_hash_is_perfect_and_minimal(keys, probe_keys):
    table = PerfectHash(pa.array(keys, pa.binary()))
    assert sorted(table.slots(pa.array(keys, pa.binary()))) == list(range(len(keys)))
    assert (table.slots(pa.array(probe_keys, pa.binary())) >= 0).tolist() == [
        key in keys for key in probe_keys
    ]


@settings(deadline=None, max_examples=300)
@given(texts=TRICKY_TEXTS)
def test_token_ids_match_tiktoken_and_decode_to_original_text(codec, encoding, texts):
    expected = [
        {"ids": encoding.encode_ordinary(text), "decoded": text.encode()}
        for text in texts
    ]
    assert codec.round_trip(pa.array(texts)).to_pylist() == expected


def test_splitting_recent_unicode_characters_matches_tiktoken(codec, encoding):
    characters = (
        chr(code) for code in range(0x34000) if unicodedata.category(chr(code)) == "Cn"
    )
    texts = [f"a{character}'s 1{character}'ll" for character in characters]
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(encoding.encode_ordinary, texts)
    )


def test_sample_round_trip(spark, sample, sample_texts, encoding):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    ids = {
        doc_id: encoding.encode_ordinary(text) for doc_id, text in sample_texts.items()
    }
    expected = [
        (
            doc_id,
            len(ids[doc_id]),
            hash_text(",".join(map(str, ids[doc_id]))),
            hash_text(sample_texts[doc_id]),
        )
        for doc_id in ids
    ]
    assert sorted(
        queries.byte_bpe_round_trip(spark, sample("sf0.001")).collect()
    ) == sorted(expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_encode_and_decode_handle_edge_case_rows(documents, ranks_path, encoding, rows):
    encoded_df = byte_bpe.encode(with_clashing_columns(documents(rows)), ranks_path)
    expected = [
        (doc_id, encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert (
        byte_bpe.decode(encoded_df, ranks_path)
        .select("doc_id", "ids", "decoded")
        .collect()
        == expected
    )


def test_unknown_ids_decode_to_null(spark, ranks_path):
    ids_df = spark.createDataFrame(
        [([0],), (None,), ([],), ([0, None],), ([-1],), ([0, 10**6],)], "ids array<int>"
    )
    decoded_df = byte_bpe.decode(ids_df.coalesce(1), ranks_path)
    assert [row.decoded for row in decoded_df.collect()] == [
        b"!",
        None,
        b"",
        None,
        None,
        None,
    ]

import hashlib
import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tiktoken import Encoding

from shiptally.llm import chunks, jobs
from shiptally.llm.bpe import BpeCodec, decode_documents, encode_documents, read_ranks
from shiptally.llm.chunks import SPLIT_PATTERN, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    make_edge_case_documents,
)
from tests.support import read_rows

TEXT_FRAGMENTS = [
    *"abestl'  \n\t.!1é日😀\u00a0\u3000\x1c\x85\u0301",
    "'ll",
    " the",
    "ing",
    "<|endoftext|>",
]
TRICKY_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def make_reference_encoder(ranks: dict):
    encoding = Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: pack_token_ids(encoding.encode_ordinary(text or ""))


@pytest.fixture(scope="module")
def ranks() -> dict:
    return read_ranks(tokenizer_path(jobs.RANKS_FILE))


@pytest.mark.parametrize("name", [jobs.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_backtracking_encoder_matches_tiktoken_and_round_trips(name):
    ranks = read_ranks(tokenizer_path(name))
    codec = BpeCodec(ranks)
    reference_encode = make_reference_encoder(ranks)

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(TRICKY_TEXTS | st.text(st.characters(exclude_categories=["Cn", "Cs"])))
    )
    def check_codec(texts):
        ids = codec.encode(texts)
        assert ids == list(map(reference_encode, texts))
        assert codec.decode(ids) == [text.encode() for text in texts]

    check_codec()


@pytest.mark.parametrize("seed", range(20))
def test_matches_tiktoken_on_random_ranks_with_unreachable_tokens(seed):
    rng = random.Random(seed)
    random_tokens = (bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60))
    tokens = dict.fromkeys([*(bytes([byte]) for byte in range(256)), *random_tokens])
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("abc", k=rng.randrange(30))) for _ in range(200)]
    assert BpeCodec(ranks).encode(texts) == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_encodes_very_long_word_in_linear_time(ranks):
    rng, codec = random.Random(0), BpeCodec(ranks)
    word = "".join(rng.choices(["th", "er", "ing", "a", "tion"], k=40_000))
    codec.encode([word])
    cache_info = codec._compatible.cache_info()
    assert cache_info.hits + cache_info.misses < 3 * len(word)


def test_chunk_encoder_evicts_least_recently_used_chunks(monkeypatch):
    monkeypatch.setattr(chunks, "REMEMBERED_BYTES", 300)
    cache_misses = []
    encode = chunks.ChunkEncoder(
        lambda chunk: cache_misses.append(chunk[0]) or chunk.encode()
    )
    for letter in "abacdab":
        assert encode([letter * 50, ""]) == [letter.encode() * 50, b""]
    assert cache_misses == list("abcdb")


def test_edge_case_documents_round_trip(spark, ranks):
    encoded_df = encode_documents(make_edge_case_documents(spark), ranks)
    reference_encode = make_reference_encoder(ranks)
    texts = dict(enumerate(EDGE_CASE_TEXTS)) | {None: None}
    expected = {
        doc_id: (len(ids := reference_encode(text)) // 4, ids)
        for doc_id, text in texts.items()
    }
    assert collect_by_id(encoded_df, "n_tokens", "ids") == expected
    decoded_rows = decode_documents(encoded_df, ranks).collect()
    assert len(decoded_rows) == len(texts) + 1
    assert dict(decoded_rows) == {
        doc_id: (text or "").encode() for doc_id, text in texts.items()
    }


def test_handles_empty_input_and_rejects_invalid_ids_and_ranks(spark, ranks):
    assert encode_documents(documents(spark, []), ranks).isEmpty()
    null_ids_df = make_df(spark, [(1,)], "doc_id long, ids binary")
    assert decode_documents(null_ids_df, ranks).first().decoded == b""
    with pytest.raises(IndexError):
        BpeCodec(ranks).decode([pack_token_ids([len(ranks)])])
    with pytest.raises(ValueError, match="each of the 256 bytes"):
        BpeCodec({b"a": 0})


def test_job_computes_digests_for_every_document(spark, tiny, ranks):
    reference_encode = make_reference_encoder(ranks)
    expected = {}
    for row in read_rows(tiny, "documents"):
        ids, text = reference_encode(row["text"]), row["text"].encode()
        digests = (hashlib.sha256(value).hexdigest() for value in (ids, text))
        expected[row["doc_id"]] = len(ids) // 4, *digests
    result_df = jobs.token_round_trips(spark, tiny)
    assert (
        collect_by_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256") == expected
    )

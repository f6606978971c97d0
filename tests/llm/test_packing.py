import random
import zlib
from collections import Counter, defaultdict
from statistics import pstdev

import numpy as np
import pytest
from pyspark.sql.functions import desc
from tokenizers import Tokenizer

from shiptally.llm import jobs
from shiptally.llm.chunks import TOKEN_ID_DTYPE, tokenizer_path
from shiptally.llm.packing import (
    AttentionCost,
    Piece,
    assemble_sequences,
    balance,
    pack_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.llm.test_bpe import TEXT_FRAGMENTS, pack_token_ids
from tests.support import read_rows, rows

COST = AttentionCost(per_token=1, per_pair=1 / 64)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path(jobs.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def pack(docs, **options):
    return pack_documents(
        docs, tokenizer_path(jobs.TOKENIZER_FILE), end_id=1, **options
    )


def reference_balanced_packing(lengths: list[int], capacity: int) -> list[Piece]:
    num_sequences = -(-sum(lengths) // capacity)
    used_tokens = [0] * num_sequences
    costs = [0] * num_sequences
    pieces = []
    pending = [(-length, document, 0) for document, length in enumerate(lengths)]
    while pending:
        pending.sort()
        neg_length, document, start = pending.pop(0)
        candidates = [
            (costs[n], n)
            for n in range(num_sequences)
            if used_tokens[n] - neg_length <= capacity
        ]
        sequence = min(
            candidates or [(used_tokens[n], costs[n], n) for n in range(num_sequences)]
        )[-1]
        length = min(-neg_length, capacity - used_tokens[sequence])
        pieces.append(Piece(sequence, used_tokens[sequence], document, start, length))
        used_tokens[sequence] += length
        costs[sequence] += COST.of(length)
        if length < -neg_length:
            pending.append((neg_length + length, document, start + length))
    return pieces


def assert_no_gaps(pieces: list, capacity: int) -> None:
    used_tokens = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == used_tokens[piece.sequence_id]
        used_tokens[piece.sequence_id] += piece.length
    assert max(used_tokens.values()) <= capacity


@pytest.mark.parametrize("seed", range(10))
def test_heap_based_balancing_matches_linear_search(seed):
    rng = random.Random(seed)
    lengths = [1 + int(rng.expovariate(1 / 25)) for _ in range(150)] + [
        64,
        64,
        128,
        300,
    ]
    assert list(balance(lengths, 64, COST)) == reference_balanced_packing(lengths, 64)


def test_attention_aware_balancing_reduces_sequence_cost_variance():
    rng = random.Random(0)
    lengths = [min(400, 1 + int(rng.expovariate(1 / 60))) for _ in range(2000)]

    def compute_cost_stddev(cost: AttentionCost) -> float:
        sequence_costs = Counter()
        for piece in balance(lengths, 512, cost):
            sequence_costs[piece.sequence] += COST.of(piece.length)
        return pstdev(sequence_costs.values())

    assert compute_cost_stddev(COST) < compute_cost_stddev(AttentionCost(per_pair=0))


def test_every_token_of_edge_case_and_random_texts_is_packed_exactly_once(
    spark, ids_of
):
    rng = random.Random(3)
    extra_texts = [
        "".join(rng.choices([*TEXT_FRAGMENTS, "Ørÿ"], k=40)) for _ in range(300)
    ] + ["twice"]
    pieces = pack(
        make_edge_case_documents(spark, extra_texts), capacity=256, pool_tokens=5000
    ).collect()
    assert_no_gaps(pieces, 256)
    actual = defaultdict(Counter)
    for piece in pieces:
        actual[piece.doc_id].update(
            enumerate(np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist(), piece.start)
        )
    texts = dict(enumerate(EDGE_CASE_TEXTS + extra_texts)) | {None: None}
    assert actual == {
        doc_id: Counter([*enumerate(ids_of(text))] * (2 if text == "twice" else 1))
        for doc_id, text in texts.items()
    }


def test_packing_is_independent_of_partitioning_and_row_order(spark):
    docs = documents(spark, [prose(n % 5, 10 + n % 3) for n in range(40)]).coalesce(1)
    expected = rows(pack(docs, capacity=100, pool_tokens=300))
    assert len({sequence >> 32 for *_, sequence, _, _, _ in expected}) > 3
    for reordered_df in docs.sortWithinPartitions(desc("doc_id")), *map(
        docs.repartition, (4, 32)
    ):
        assert rows(pack(reordered_df, capacity=100, pool_tokens=300)) == expected


@pytest.mark.parametrize(("words", "padding"), [(3, 0), (4, 11)])
def test_sequence_is_padded_unless_length_is_power_of_two(
    spark, ids_of, words, padding
):
    pieces = pack(documents(spark, [" a" * words]), capacity=16)
    sequences = assemble_sequences(pieces, pad_id=7, capacity=16)
    expected = pack_token_ids(ids_of(" a" * words) + [7] * padding)
    assert rows(sequences, "lengths", "ids") == [([words + 1], expected)]


def test_handles_empty_input_and_rejects_non_byte_level_tokenizers(spark):
    assert pack(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(
            documents(spark, []), tokenizer_path("word_bpe_49k.json"), end_id=1
        )


def test_job_packs_all_documents_with_little_padding(spark, tiny, ids_of):
    ids_by_doc = {
        row["doc_id"]: ids_of(row["text"]) for row in read_rows(tiny, "documents")
    }
    pieces = jobs.packed_pieces(spark, tiny).collect()
    assert_no_gaps(pieces, 2048)
    for piece in pieces:
        expected_ids = ids_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(pack_token_ids(expected_ids))
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert total_tokens > 0.98 * 2048 * len({piece.sequence_id for piece in pieces})

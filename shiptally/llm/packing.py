"""Pack tokenized documents into training sequences with balanced compute cost.

With intra-document attention, one long document costs more than several short ones of the same
total length, and a training step is as slow as its most expensive sequence. Documents are therefore
packed longest first, each into the lowest-cost sequence with enough capacity left. They are
tokenized before the shuffle, then hash-partitioned into shards that are packed independently. The
sequences thus depend only on the documents, not on the input files or partitioning, and each one
draws from the whole corpus.

Null or empty text yields only the end id, and very long text is split into multiple pieces. Length
ties are broken by `doc_id`, and cost ties by the lowest sequence index. Every row is treated as a
document, including duplicates and rows with a null `doc_id`. Other columns are ignored, and empty
input produces empty output.
"""

import heapq
import json
import re
import struct
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from shiptally.llm.chunks import TOKEN_ID_DTYPE, ChunkEncoder
from shiptally.llm.corpus import clean_text
from shiptally.llm.workers import map_batches, map_texts, cache_per_worker

PIECE_SCHEMA = (
    "start long, length long, doc_tokens long, sequence_id long, offset long, cost double, "
    "ids binary"
)
PIECE_BATCH_SIZE = 256
# A deliberate underestimate for most text, so that a shard usually fits in one pool.
BYTES_PER_TOKEN = 2
SHARDS_PER_TASK = 4

# Matches chunks that the pre-tokenizer regex is guaranteed not to split.
LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


class AttentionCost(NamedTuple):
    """Cost model for a piece: feed-forward cost per token plus attention cost per token pair."""

    per_token: float = 1.0
    per_pair: float = 1 / 4096

    def of(self, length: int) -> float:
        return self.per_token * length + self.per_pair * length * length


class Piece(NamedTuple):
    sequence: int
    offset: int
    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    capacity: int = 2048,
    cost: AttentionCost = AttentionCost(),
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Return one row per document piece, with its placement and `ids` (little-endian 32-bit).

    Each document is encoded with a byte-level `tokenizers` file and terminated with `end_id`. A
    piece holds `length` of the document's `doc_tokens` ids, beginning at `start`, and is placed at
    `offset` in sequence `sequence_id`. Each pool of about `pool_tokens` tokens needs less than one
    sequence's worth of padding.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    get_encoder = cache_per_worker(
        docs.sparkSession, _build_chunk_encoder, _read_tokenizer(tokenizer_file)
    )
    end_bytes = struct.pack("<I", end_id)

    def encode_texts(texts):
        return [[ids + end_bytes for ids in get_encoder()(texts)]]

    def iter_piece_rows(batches):
        for shard, rows in groupby(_iter_rows(batches), itemgetter(0)):
            base_sequence_id = shard << 32
            for pool in _iter_pools((row[1:] for row in rows), pool_tokens):
                lengths = [len(ids) // TOKEN_ID_DTYPE.itemsize for _, ids in pool]
                pieces = sorted(balance(lengths, capacity, cost))
                for seq_index, offset, doc_index, start, length in pieces:
                    doc_id, ids = pool[doc_index]
                    placement = base_sequence_id + seq_index, offset, cost.of(length)
                    piece_ids = ids[
                        start
                        * TOKEN_ID_DTYPE.itemsize : (start + length)
                        * TOKEN_ID_DTYPE.itemsize
                    ]
                    yield doc_id, start, length, lengths[
                        doc_index
                    ], *placement, piece_ids
                base_sequence_id += pieces[-1].sequence + 1
                pool.clear()

    def pack_partition(batches):
        for rows in batched(iter_piece_rows(batches), PIECE_BATCH_SIZE):
            yield map(list, zip(*rows, strict=True))

    texts_df = docs.select("doc_id", clean_text("text").alias("text"))
    total_bytes = (
        texts_df.agg(F.sum(octet_length("text") + BYTES_PER_TOKEN)).first()[0] or 0
    )
    num_shards = 1 + total_bytes // (BYTES_PER_TOKEN * pool_tokens)
    shard_col = (
        pmod(xxhash64("doc_id", "text"), lit(num_shards)).cast("int").alias("shard")
    )
    encoded_df = map_texts(
        texts_df.select(shard_col, "doc_id", "text"), encode_texts, "ids binary"
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    partitioned_df = encoded_df.repartitionById(
        min(num_shards, max(parallelism, num_shards // SHARDS_PER_TASK)), "shard"
    )
    schema = StructType([texts_df.schema[0], *StructType.fromDDL(PIECE_SCHEMA)])
    return map_batches(
        partitioned_df.sortWithinPartitions(*partitioned_df.columns),
        pack_partition,
        schema,
    )


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence, with its `ids` and the piece `lengths` for the attention mask.

    Sequences are padded to `capacity` unless their length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(F.struct("offset", "length", "ids"))).alias(
        "placed"
    )
    sequences_df = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    ids = aggregate(
        "placed.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(
        ids, capacity * TOKEN_ID_DTYPE.itemsize, lit(struct.pack("<I", pad_id))
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("placed.length").alias("lengths"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
    )


def balance(lengths: list[int], capacity: int, cost: AttentionCost) -> Iterator[Piece]:
    """Assign documents to the minimum number of sequences that can hold their tokens.

    A document is split only if it fits in no sequence: its prefix fills the sequence with the most
    free space, and the remainder is requeued. Lengths are processed in descending order, so a
    sequence too full for the current document can be set aside until a short enough one comes up,
    which makes each step O(log n).
    """
    num_sequences = -(-sum(lengths) // capacity)
    free_space = [capacity] * num_sequences
    total_costs = [0.0] * num_sequences
    pending = sorted(
        (-length, doc_index, 0) for doc_index, length in enumerate(lengths) if length
    )
    cost_heap = []
    space_heap = [(-capacity, 0.0, seq_index) for seq_index in range(num_sequences)]
    while pending:
        neg_length, doc_index, start = heapq.heappop(pending)
        required = -neg_length
        while space_heap and -space_heap[0][0] >= required:
            heapq.heappush(cost_heap, heapq.heappop(space_heap)[1:])
        seq_index = heapq.heappop(cost_heap or space_heap)[-1]
        length = min(required, free_space[seq_index])
        yield Piece(
            seq_index, capacity - free_space[seq_index], doc_index, start, length
        )
        free_space[seq_index] -= length
        total_costs[seq_index] += cost.of(length)
        if free_space[seq_index]:
            heapq.heappush(
                space_heap, (-free_space[seq_index], total_costs[seq_index], seq_index)
            )
        if length < required:
            heapq.heappush(pending, (length - required, doc_index, start + length))


def _iter_rows(batches) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), PIECE_BATCH_SIZE):
            yield from zip(
                *batch.slice(start, PIECE_BATCH_SIZE).to_pydict().values(), strict=True
            )


def _iter_pools(documents: Iterable[tuple], pool_tokens: int) -> Iterator[list[tuple]]:
    pool, num_tokens = [], 0
    for doc_id, ids in documents:
        pool.append((doc_id, ids))
        num_tokens += len(ids) // TOKEN_ID_DTYPE.itemsize
        if num_tokens >= pool_tokens:
            yield pool
            pool, num_tokens = [], 0
    if pool:
        yield pool


def _read_tokenizer(path: str) -> str:
    """Return a tokenizer file's JSON after validating that it is compatible with `ChunkEncoder`."""
    text = Path(path).read_text(encoding="utf-8")
    definition = json.loads(text)
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_plain = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not is_plain
        or definition.get("normalizer")
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    if any(not token["special"] for token in definition.get("added_tokens", ())):
        raise ValueError(f"{path} adds tokens that are not special")
    return text


def _build_chunk_encoder(definition: str) -> ChunkEncoder:
    tokenizer = Tokenizer.from_str(definition)
    # Encode special-token literals as plain text so that they cannot terminate a document.
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    apply_merges = tokenizer.model.tokenize
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    byte_level_table = [pre_tokenize(chr(code))[0][0] for code in range(256)]

    def encode(chunk: str) -> bytes:
        # Fast path: for a single word, pre- and post-processing would dominate the runtime.
        if LATIN_WORD.fullmatch(chunk):
            ids = [
                token.id for token in apply_merges(chunk.translate(byte_level_table))
            ]
        else:
            ids = tokenizer.encode(chunk, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    return ChunkEncoder(encode)

"""Linear-time byte-level BPE encoding, and decoding.

Merging pairs by rank is slow on long pieces. However, a token sequence is the result of those
merges if and only if every adjacent pair is compatible, meaning that BPE on the pair's bytes
reproduces the pair. The encoder therefore greedily takes the longest token compatible with the
previous one, and backtracks to shorter tokens at a dead end. Only one compatible sequence ends at
any position, so no position is visited twice.

A null text is treated as empty and has no ids; null ids decode to empty bytes. Strings that look
like special tokens are encoded as ordinary text. Among equal pairs, the leftmost merges first. Rows
are encoded independently, regardless of `doc_id`. Other columns are ignored, and empty input gives
empty output. Very long texts and words are encoded without truncation, in linear time.
"""

import base64
import struct
from functools import lru_cache
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shiptally.llm.chunks import (
    TOKEN_ID_DTYPE,
    SPLIT_PATTERN,
    ChunkEncoder,
    concat_by_offsets,
)
from shiptally.llm.workers import map_batches, map_texts, cache_per_worker

PAIR_CACHE_SIZE = 200_000

Ranks = dict[bytes, int]


def read_ranks(path: str) -> Ranks:
    """Read a rank file, where each line holds a base64-encoded token and its rank (token id)."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode_documents(
    docs: DataFrame, ranks: Ranks, *, decode_again: bool = False
) -> DataFrame:
    """Tokenize each text, returning `doc_id`, `n_tokens` and `ids` (packed little-endian uint32).

    With `decode_again`, the ids are also decoded in the same pass into the binary column `decoded`.
    """
    get_codec = cache_per_worker(docs.sparkSession, BpeCodec, ranks)

    def encode(texts):
        ids = get_codec().encode(texts)
        columns = [[len(packed) // TOKEN_ID_DTYPE.itemsize for packed in ids], ids]
        return [*columns, get_codec().decode(ids)] if decode_again else columns

    added_schema = "n_tokens long, ids binary" + (
        ", decoded binary" if decode_again else ""
    )
    return map_texts(docs.select("doc_id", "text"), encode, added_schema)


def decode_documents(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and binary `decoded`. Fails on an unknown id."""
    get_codec = cache_per_worker(encoded_df.sparkSession, BpeCodec, ranks)

    def decode(batches):
        for batch in batches:
            yield batch["doc_id"], get_codec().decode(
                batch["ids"].fill_null(b"").to_pylist()
            )

    ids_df = encoded_df.select("doc_id", "ids")
    return map_batches(ids_df, decode, ids_df.toDF("doc_id", "decoded").schema)


class BpeCodec:
    """Encoder and decoder for one vocabulary. Bytes are stored as Latin-1 strings, one character
    per byte, because the Aho-Corasick automaton matches strings."""

    def __init__(self, ranks: Ranks):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._shorter = {token: self._longest_prefix(token) for token in self._ranks}
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._survives_merging)
        self._split = regex.compile(SPLIT_PATTERN).findall
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            list(map(id_to_token.get, range(max(id_to_token) + 1))), pa.large_binary()
        )
        self.encode = ChunkEncoder(self._encode_chunk)

    def decode(self, packed_ids: list[bytes]) -> list[bytes]:
        tokens = self._tokens.take(np.frombuffer(b"".join(packed_ids), TOKEN_ID_DTYPE))
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        return concat_by_offsets(
            tokens, np.cumsum([0, *map(len, packed_ids)]) // TOKEN_ID_DTYPE.itemsize
        )

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = [
            self._ranks[token]
            for piece in self._split(chunk)
            for token in self._tokenize(piece.encode().decode("latin-1"))
        ]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _tokenize(self, piece: str) -> list[str]:
        if piece in self._ranks:
            return [piece]
        # Matches are ordered by end position, so the longest one at each start is written last.
        longest_match = {
            end + 1 - len(token): token for end, token in self._automaton.iter(piece)
        }
        next_prefix = self._shorter
        is_compatible = self._compatible
        tokens = []
        position = 0
        candidate = longest_match[0]
        while position < len(piece):
            if not candidate:
                last_token = tokens.pop()
                position = position - len(last_token)
                candidate = next_prefix[last_token]
            elif tokens and not is_compatible(tokens[-1], candidate):
                candidate = next_prefix[candidate]
            else:
                tokens.append(candidate)
                position += len(candidate)
                candidate = longest_match.get(position)
        return tokens

    def _longest_prefix(self, token: str) -> str:
        """Return the token's longest proper prefix in the vocabulary; empty for a single byte."""
        prefix = token[:-1]
        while prefix and prefix not in self._ranks:
            prefix = prefix[:-1]
        return prefix

    def _survives_merging(self, left: str, right: str) -> bool:
        parts = list(left + right)
        while len(parts) > 1:
            ranks = [
                self._ranks.get(first + second, inf)
                for first, second in pairwise(parts)
            ]
            min_rank = min(ranks)
            if min_rank == inf:
                break
            idx = ranks.index(min_rank)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return parts == [left, right]

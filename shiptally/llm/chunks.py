"""Fast batch tokenization that encodes each distinct chunk of text only once.

Byte-level BPE pre-tokenizes text with `SPLIT_PATTERN` and never merges across a split. Some splits
can be detected from the surrounding ASCII bytes alone, so numpy finds them for a whole batch. The
text between two splits, usually a word, is a chunk. Chunks repeat so often that few need encoding.
"""

import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pre-tokenization regex of the public byte-level BPE vocabularies with 50,000 merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are serialized as one binary value per text, packed as little-endian uint32.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Per-encoder size limit for cached chunks and token ids from earlier batches, including offsets.
REMEMBERED_BYTES = 16 << 20

_LETTER, _VISIBLE, _ASCII, _SPACE = 1, 2, 4, 8
_BYTE_CLASS = bytes(
    _LETTER * (chr(byte) in string.ascii_letters)
    + _VISIBLE * (0x20 < byte < 0x7F)
    + _ASCII * (byte < 0x80)
    + _SPACE * (byte == 0x20)
    for byte in range(256)
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class ChunkEncoder:
    """Caching batch encoder that wraps a function mapping a short text to packed token ids."""

    def __init__(self, encode_fn: Callable[[str], bytes]):
        self._encode = encode_fn
        # LRU cache, most recently used first. Python objects would take six times the memory.
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def __call__(self, texts: list[str]) -> list[bytes]:
        utf8_texts = [text.encode() for text in texts]
        data = b"".join(utf8_texts)
        text_offsets = np.cumsum([0, *map(len, utf8_texts)])
        is_split = _find_safe_splits(data)
        is_split[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_split)
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
        ).dictionary_encode()
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        return concat_by_offsets(ids, np.searchsorted(chunk_offsets, text_offsets))

    def _ids_of(self, distinct: pa.LargeStringArray) -> pa.LargeBinaryArray:
        positions = pc.index_in(self._chunks, distinct)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct)), hits)
        encoded = list(
            map(self._encode, distinct.take(misses).to_numpy(zero_copy_only=False))
        )
        id_arrays = [
            self._ids.filter(positions.is_valid()),
            pa.array(encoded, self._ids.type),
        ]
        ids = pa.concat_arrays(id_arrays).take(
            np.argsort(np.concatenate([hits, misses]))
        )

        unused = np.flatnonzero(positions.is_null())
        sizes = pc.add(
            pc.binary_length(self._chunks), pc.binary_length(self._ids)
        ).to_numpy()
        unused = unused[np.cumsum(sizes[unused] + 16) <= REMEMBERED_BYTES]
        self._chunks = pa.concat_arrays([distinct, self._chunks.take(unused)])
        self._ids = pa.concat_arrays([ids, self._ids.take(unused)])
        return ids


def concat_by_offsets(
    values: pa.LargeBinaryArray, boundaries: np.ndarray
) -> list[bytes]:
    """Concatenate the values between consecutive boundaries. `values` must not be a slice."""
    _, offsets, data = values.buffers()
    new_offsets = pa.py_buffer(
        np.frombuffer(offsets, np.int64, len(values) + 1)[boundaries]
    )
    return pa.Array.from_buffers(
        values.type, len(boundaries) - 1, [None, new_offsets, data]
    ).to_pylist()


def _find_safe_splits(data: bytes) -> np.ndarray:
    """Return a mask of the byte positions where `SPLIT_PATTERN` is guaranteed to start a match.

    These are the ends of letter runs and spaces adjacent to a visible character. Splitting there
    does not change the matches on either side.
    """
    classes = np.frombuffer(b"\0" + data.translate(_BYTE_CLASS) + b"\0\0", np.uint8)
    before = classes[:-2]
    current = classes[1:-1]
    after = classes[2:]
    is_word_end = (before & _LETTER > 0) & (current & (_ASCII | _LETTER) == _ASCII)
    return is_word_end | (current & _SPACE > 0) & ((before | after) & _VISIBLE > 0)

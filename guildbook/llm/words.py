"""Vectorized tokenization of text batches, without allocating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from guildbook.llm.arrays import mix64

# Word character classes. All non-ASCII characters count as word characters.
NON_BLANK = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_LONG_WORD_BYTES = 64
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_WORD_BYTE_TABLES = {
    char_class: bytes(bool(re.fullmatch(char_class, chr(byte))) for byte in range(256))
    for char_class in (NON_BLANK, ALPHANUMERIC)
}


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Text ``t`` has the words ``bounds[t]:bounds[t + 1]``, and word ``w`` has the bytes
    ``data[edges[2 * w]:edges[2 * w + 1]]``.
    """

    data: bytes
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, char_class: str, lower: bool = True
    ) -> TokenizedTexts:
        """Tokenize texts into runs of ``char_class``, first lowercasing A-Z if ``lower`` is set."""
        encoded_texts = encode_utf8(texts)
        # Trailing padding lets ``hashes`` read eight bytes from any offset in the last word.
        data = b" ".join([*encoded_texts, b" " * 8])
        data = data.lower() if lower else data
        in_word = np.frombuffer(data.translate(_WORD_BYTE_TABLES[char_class]), bool)
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        text_starts = np.cumsum([0, *(len(encoded) + 1 for encoded in encoded_texts)])
        return cls(data, edges, np.searchsorted(edges, text_starts) // 2)

    def __len__(self) -> int:
        return len(self.edges) // 2

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def spell(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        buffers = [
            None,
            pa.py_buffer(np.append(0, self.edges)),
            pa.py_buffer(self.data),
        ]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_binary(), len(self.edges), buffers
        )
        return gaps_and_words.take(2 * word_indices + 1)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing eight bytes at a time."""
        starts, ends = self.edges[0::2], self.edges[1::2]
        lengths = ends - starts
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

        def read_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            return blocks[offsets] & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]

        hashes = mix64(read_blocks(starts, lengths)) + lengths.astype(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            if not len(pending):
                break
            next_blocks = read_blocks(
                starts[pending] + offset, lengths[pending] - offset
            )
            hashes[pending] = mix64(mix64(hashes[pending]) ^ next_blocks)
            pending = pending[lengths[pending] > offset + 8]
        for word_index in pending:
            digest = blake2b(
                self.data[starts[word_index] : ends[word_index]], digest_size=8
            ).digest()
            hashes[word_index] = int.from_bytes(digest)
        return hashes

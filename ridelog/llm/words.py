"""Vectorized tokenization of text batches within a task, without allocating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sets of ASCII characters that separate words.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_ALPHABETIC = bytes(code for code in range(128) if not chr(code).isalpha())

# 2^64 divided by the golden ratio: an odd multiplier that mixes every input bit into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The ASCII-lowercased words of a batch of texts, indexed consecutively across the batch.

    Attributes:
        data: UTF-8 buffer of all texts, with separators replaced by spaces and a space around each text.
        starts, ends: Byte offsets of each word in ``data``.
        first: Index of each text's first word, followed by the total word count.
        counts: Number of words in each text.
        owners: Index of the text that each word belongs to.
    """

    def __init__(self, texts: pa.Array, separators: bytes):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        self.data = b" ".join([b"", *encoded, b""]).translate(translation_table)
        is_word_byte = np.frombuffer(self.data, np.uint8) != ord(" ")
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.first = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.first)
        self.owners = np.repeat(np.arange(len(texts), dtype=np.int32), self.counts)

    @classmethod
    def of_any_script(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Tokenize with Unicode lowercasing, also splitting on non-ASCII punctuation, symbols and whitespace."""
        return cls(
            pc.utf8_lower(
                pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
            ),
            separators,
        )

    def __len__(self) -> int:
        return len(self.starts)

    def joined(self) -> bytes:
        """Concatenate all words, each followed by exactly one space."""
        data = np.frombuffer(self.data, np.uint8)
        mask = data != ord(" ")
        mask[self.ends] = True
        return data[mask].tobytes()

    def encode(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        offsets = pa.py_buffer(np.append(self._edges, len(self.data)))
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(self._edges), offsets, pa.py_buffer(self.data)
        )
        encoded = words_and_gaps.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def characters(
        self, first_words: np.ndarray, end_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert half-open word ranges to zero-based start and end code point offsets within their texts."""
        if not len(first_words):
            return first_words, end_words
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) >> 6 == 0b10
        )
        text_offsets = self._text_starts[self.owners[first_words]]
        byte_offsets = np.stack(
            [text_offsets, self.starts[first_words], self.ends[end_words - 1]]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return start - text_start, end - text_start


def extend_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Extend each unsigned 64-bit sequence hash with one more value. The high bits of the result are the best mixed."""
    return (
        (hashes ^ (hashes >> np.uint64(29))) * _HASH_MULTIPLIER + values
    ) * _HASH_MULTIPLIER

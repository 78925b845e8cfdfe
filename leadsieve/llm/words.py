"""Split a text column into words and word shingles, stored as flat arrays.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are lowercased.
"""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from leadsieve.llm.batches import lengths_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Translation table that maps word bytes to their lowercase form and separators to 0.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters + string.digits else 0
    for byte in range(256)
).lower()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.large_binary()).to_pylist()),
        np.uint64,
    )


def to_delimited_bytes(
    strings: pa.Array, prefix: str, suffix: str
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each string in `prefix` and `suffix` and return the UTF-8 bytes and offsets. Nulls are treated as empty."""
    prefix, suffix, separator = (
        pa.scalar(value, pa.large_string()) for value in (prefix, suffix, "")
    )
    delimited = pc.binary_join_element_wise(
        prefix, strings.cast(pa.large_string()).fill_null(""), suffix, separator
    )
    offsets = lengths_to_offsets(pc.binary_length(delimited).to_numpy())
    return np.frombuffer(delimited.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order. Text `i` spans `offsets[i]:offsets[i + 1]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    # The concatenated newline-terminated texts, and the byte offset of each text and word within them.
    data: np.ndarray
    text_starts: np.ndarray
    word_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split the texts into words. A null text has no words."""
        data, text_starts = to_delimited_bytes(texts, "", "\n")
        normalized = data.tobytes().translate(_WORD_BYTES)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(normalized, np.uint8) != 0, prepend=False)
        )
        starts, ends = boundaries[0::2], boundaries[1::2]
        buffers = pa.py_buffer(lengths_to_offsets(ends - starts)), pa.py_buffer(
            normalized.translate(None, b"\0")
        )
        encoded = pa.LargeStringArray.from_buffers(
            len(starts), *buffers
        ).dictionary_encode()
        offsets = np.searchsorted(starts, text_starts)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets,
            data,
            text_starts,
            starts,
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def remaining(self) -> np.ndarray:
        """For each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.codes))

    @cached_property
    def _hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def shingles(self, size: int) -> np.ndarray:
        """Hash the `size`-word shingle starting at each word. Shingles are truncated at the end of their text."""
        shingle_hashes = self._hashes.copy()
        for shift, multiplier in enumerate(
            mix64(np.arange(1, size, dtype=np.uint64)) | 1, start=1
        ):
            shingle_hashes[:-shift] += (
                self._hashes[shift:] * multiplier * (self.remaining[:-shift] > shift)
            )
        return mix64(shingle_hashes)

    def at(self, positions: np.ndarray) -> pa.Array:
        """Return the words at the given positions."""
        return self.vocabulary.take(self.codes[positions]).cast(pa.string())

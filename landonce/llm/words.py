"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SPACE = ord(" ")
_LETTERS_AND_DIGITS = (string.ascii_letters + string.digits).encode()

# Translation tables that define word boundaries by mapping every delimiter byte to a space.
WHITESPACE_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_ALNUM_TRANSLATION = bytes(
    byte if byte >= 0x80 or byte in _LETTERS_AND_DIGITS else _SPACE
    for byte in range(256)
).lower()

LANE_BYTES = 8
LANE_OF_SPACES = np.uint64(int.from_bytes(b" " * LANE_BYTES))
_LANES_HASHED = 4
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(LANE_BYTES + 1)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return one hash per sliding window of `window_size` consecutive hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, window_size):
        combined *= _GOLDEN_RATIO
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


class TokenizedTexts:
    """The words of a batch of texts, in order, as byte ranges (`starts`, `ends`) into `data`.

    Text `t` has `counts[t]` words, starting at word index `first[t]` and byte offset
    `text_starts[t]`.
    """

    def __init__(self, texts: pa.Array, translation: bytes):
        space_prefixed = pc.binary_join_element_wise(
            "", texts.fill_null("").cast(pa.string()), " "
        )
        _, offsets, data = space_prefixed.buffers()
        bounds = np.frombuffer(offsets, np.int32, len(space_prefixed) + 1)
        padding = b" " * (LANE_BYTES * _LANES_HASHED)
        self.data = (
            data[: int(bounds[-1])].to_pybytes().translate(translation) + padding
        )
        is_word_byte = np.frombuffer(self.data, np.uint8) != _SPACE
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.text_starts = bounds + 1
        self.first = np.searchsorted(self.starts, bounds)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self))

    def characters_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the UTF-8 buffer to character offsets."""
        continuations = np.flatnonzero(np.frombuffer(self.data, np.uint8) >> 6 == 0b10)
        return byte_offsets - np.searchsorted(continuations, byte_offsets)

    def strings(self, word_indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as an Arrow string array."""
        offsets = np.append(self._edges, len(self.data)).astype(np.int32)
        words_and_gaps = pa.StringArray.from_buffers(
            len(self._edges), pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(2 * word_indices)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = self.ends - self.starts
        hashes = mix64(read_lane(self.data, self.starts, lengths))
        pending = np.flatnonzero(lengths > LANE_BYTES)
        for offset in range(LANE_BYTES, LANE_BYTES * _LANES_HASHED, LANE_BYTES):
            lane = read_lane(
                self.data, self.starts[pending] + offset, lengths[pending] - offset
            )
            hashes[pending] = mix64(hashes[pending] ^ lane)
            pending = pending[lengths[pending] > offset + LANE_BYTES]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes


def read_lane(
    data: bytes | np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to 8 bytes from each start offset into a uint64, encoding spaces and padding as 0."""
    sliding_view = np.ndarray(len(data) - LANE_BYTES + 1, "<u8", data, strides=(1,))
    return (sliding_view[starts] ^ LANE_OF_SPACES) & _LOW_BYTE_MASKS.take(
        lengths, mode="clip"
    )

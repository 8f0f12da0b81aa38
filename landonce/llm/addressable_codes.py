"""Directly addressable codes (DACs): variable-length integer encoding with random access.

Based on Brisaboa, Ladra and Navarro (2013). Each value is split into chunks, least significant bits
first. Level 0 stores the first chunk of every value, level 1 the second chunk of values that need
one, and so on. A continuation bitmap marks the values with more chunks, and a value's rank (the
number of set bits before it) is its index in the next level. A rank directory provides the rank
from one counter and at most 64 bytes of the bitmap.

Binary layout (little-endian):

    number of levels                                     1 byte
    per level: bits per chunk, number of chunks          1 + 8 bytes
    per level: bit-packed chunks, in groups of eight
               continuation bitmap                       omitted on the last level
               rank at every 512th bit                   4 bytes each, omitted on the last level
"""

import struct
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

_LEVEL_HEADER_FORMAT = "<BQ"
_RANK_BLOCK_BITS = 512
_CONTINUATION_COST_BITS = 1 + 32 / _RANK_BLOCK_BITS

# Takes a byte count and an offset, like the `read_at` method of a PyArrow file.
ReadAt = Callable[[int, int], bytes]


def encode(values: np.ndarray, widths: Sequence[int] | None = None) -> bytes:
    """Encode fewer than 2**32 unsigned 32-bit values, using optimal chunk widths by default."""
    if getattr(values, "dtype", None) != np.uint16:
        values = np.asarray(values, np.uint32)
    widths = widths or find_optimal_widths(values)
    if int(values.max(initial=0)) >> sum(widths):
        raise ValueError(f"chunks of {widths} bits cannot hold {values.max()}")
    header, body = [bytes([len(widths)])], []
    for level, width in enumerate(widths, 1):
        header.append(struct.pack(_LEVEL_HEADER_FORMAT, width, len(values)))
        body.append(
            _pack_bits(values & min(2**width - 1, np.iinfo(values.dtype).max), width)
        )
        if level < len(widths):
            values = values >> width
            continuation_mask = values > 0
            bitmap = np.packbits(continuation_mask, bitorder="little")
            body += [bitmap.tobytes(), _build_rank_directory(bitmap).tobytes()]
            values = values[continuation_mask]
    return b"".join(header + body)


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize the encoded size, using dynamic programming."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts = [
        len(values),
        *(np.count_nonzero(values >= 2**bit) for bit in range(1, max_bits)),
    ]
    best = {max_bits: (0.0, [])}
    for start in reversed(range(max_bits)):
        best[start] = min(
            (
                counts[start]
                * (end - start + _CONTINUATION_COST_BITS * (end < max_bits))
                + best[end][0],
                [end - start, *best[end][1]],
            )
            for end in range(start + 1, max_bits + 1)
        )
    return best[0][1]


class _Level(NamedTuple):
    width: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class CodedSequence:
    """Random-access view of an encoded sequence at `offset`. Reads only the bytes it needs.

    `end` is the offset of the first byte after the sequence.
    """

    def __init__(self, read_at: ReadAt, offset: int = 0):
        self._read_at = read_at
        header = read_at(
            read_at(1, offset)[0] * struct.calcsize(_LEVEL_HEADER_FORMAT), offset + 1
        )
        level_headers = list(struct.iter_unpack(_LEVEL_HEADER_FORMAT, header))
        self._length = level_headers[0][1]
        self._levels = []
        offset += 1 + len(header)
        for width, count in level_headers:
            num_groups = -(-count // 8)
            self.end = offset + num_groups * width
            self._levels.append(_Level(width, offset, self.end, self.end + num_groups))
            offset = self.end + num_groups + 4 * -(-count // _RANK_BLOCK_BITS)

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, key: int | slice) -> int | np.ndarray:
        indices = range(self._length)[key]
        if isinstance(indices, int):
            return int(self._decode(0, indices, indices + 1)[0])
        if indices.step != 1:
            raise ValueError("only consecutive values can be read at once")
        return (
            self._decode(0, indices.start, indices.stop)
            if indices
            else np.empty(0, np.uint32)
        )

    def _decode(self, depth: int, start: int, stop: int) -> np.ndarray:
        """Decode a range with one rank lookup per level, since its chunks are contiguous."""
        level = self._levels[depth]
        first, last = start // 8, -(-stop // 8)
        packed = self._read_at(
            (last - first) * level.width, level.chunks_at + first * level.width
        )
        values = _unpack_bits(packed, level.width)[start - 8 * first : stop - 8 * first]
        if depth + 1 == len(self._levels):
            return values

        block, bit_offset = divmod(start, _RANK_BLOCK_BITS)
        first = block * _RANK_BLOCK_BITS // 8
        bitmap = np.frombuffer(
            self._read_at(last - first, level.bitmap_at + first), np.uint8
        )
        bits = np.unpackbits(bitmap, count=stop - 8 * first, bitorder="little").view(
            bool
        )
        continuation_indices = np.flatnonzero(bits[bit_offset:])
        if len(continuation_indices):
            block_rank = int.from_bytes(
                self._read_at(4, level.ranks_at + 4 * block), "little"
            )
            rank = block_rank + int(np.count_nonzero(bits[:bit_offset]))
            high_bits = self._decode(depth + 1, rank, rank + len(continuation_indices))
            values[continuation_indices] |= high_bits << level.width
        return values


def _build_rank_directory(bitmap: np.ndarray) -> np.ndarray:
    words = np.pad(bitmap, (0, -len(bitmap) % (_RANK_BLOCK_BITS // 8))).view("<u8")
    popcounts = np.bitwise_count(words).reshape(-1, _RANK_BLOCK_BITS // 64).sum(axis=1)
    return (np.cumsum(popcounts) - popcounts).astype("<u4")


def _pack_bits(chunks: np.ndarray, width: int) -> bytes:
    """Pack each group of eight chunks into `width` bytes."""
    groups = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8)
    words = np.zeros((len(groups), -(-width // 8)), "<u8")
    for chunk_index in range(8):
        word_index, shift = divmod(chunk_index * width, 64)
        column = groups[:, chunk_index].astype(np.uint64)
        words[:, word_index] |= column << shift
        if shift + width > 64:
            words[:, word_index + 1] |= column >> (64 - shift)
    return np.ascontiguousarray(words.view(np.uint8)[:, :width]).tobytes()


def _unpack_bits(packed: bytes, width: int) -> np.ndarray:
    padded = packed + bytes(8)
    groups = np.empty((len(packed) // width, 8), np.uint32)
    for chunk_index in range(8):
        byte_offset, shift = divmod(chunk_index * width, 8)
        words = np.ndarray(
            len(groups), "<u8", padded, offset=byte_offset, strides=(width,)
        )
        groups[:, chunk_index] = (words >> shift) & (2**width - 1)
    return groups.ravel()

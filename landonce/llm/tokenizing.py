"""Encodes texts with the `tokenizers` library, caching the token ids of frequent words."""

import json
import re
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from landonce.llm.batches import counts_to_offsets, concat_ranges
from landonce.llm.words import (
    WHITESPACE_TRANSLATION,
    LANE_BYTES,
    LANE_OF_SPACES,
    TokenizedTexts,
    mix64,
    read_lane,
)

# Preprocessing steps of a word-level BPE tokenizer: lowercase the text, then split it into runs of
# letters, single digits and runs of punctuation, dropping the whitespace.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Of those steps, only the final byte-level mapping affects a word of lowercase Latin letters.
_PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")

# Together these limit the cache to about 100 MB per Python worker.
_CACHE_SLOTS = 2**21
_KEY_LANES = 3
_POOL_IDS = 2**23

_PIECES_AT_ONCE = 2**17
_PIECES_PER_CALL = 256

# UTF-8 sequences with this lead byte or higher may be combining marks.
_FIRST_COMBINING_LEAD = 0xCC


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast a tokenizer definition to the executors for use by `get_worker_encoder`."""
    return spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )


def get_worker_encoder(tokenizer: Broadcast) -> "TextEncoder":
    """Return this Python worker's encoder, stored on the broadcast so tasks reuse its cache."""
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = TextEncoder(tokenizer.value["definition"])
    return tokenizer.value["encoder"]


class TextEncoder:
    """Batch equivalent of `Tokenizer.encode(text, add_special_tokens=False)`. Never truncates."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = None
        if _is_word_level(config := json.loads(definition)):
            ids = [
                *config["model"]["vocab"].values(),
                *(t["id"] for t in config["added_tokens"]),
            ]
            self._cache = _PieceCache(self._tokenizer, max(ids))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Nulls count as empty."""
        if self._cache is None:
            encode = partial(self._tokenizer.encode, add_special_tokens=False)
            encoded = [
                np.array(encode(text or "").ids, np.uint32)
                for text in texts.to_pylist()
            ]
            return np.concatenate(encoded), np.array([len(ids) for ids in encoded])

        words = TokenizedTexts(texts, WHITESPACE_TRANSLATION)
        data, starts, ends = _split_into_pieces(words)
        chunks = [
            self._cache.encode(
                data, starts[i:][:_PIECES_AT_ONCE], ends[i:][:_PIECES_AT_ONCE]
            )
            for i in range(0, len(starts) + 1, _PIECES_AT_ONCE)
        ]
        ids, counts = map(np.concatenate, zip(*chunks))
        return ids, np.diff(
            counts_to_offsets(counts)[np.searchsorted(starts, words.text_starts)]
        )


def _is_word_level(definition: dict) -> bool:
    """Return whether encoding piece by piece is known to match encoding the whole text."""
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_LEVEL_PRE_TOKENIZERS
        and definition["model"].get("type") == "BPE"
        and not definition["model"].get("dropout")
        and all(
            token["content"].startswith("<")
            and not token["single_word"]
            and set(token["content"]).isdisjoint("., \t\n\v\f\r")
            for token in definition["added_tokens"]
        )
    )


def _split_into_pieces(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer and piece byte ranges so that `Word`, `word` and `word,` share a cache entry.

    A capital is kept if a combining mark may follow, since lowercasing changes how they compose.
    """
    data = np.frombuffer(words.data, np.uint8).copy()
    starts, ends = words.starts, words.ends
    should_lowercase = (data[starts] - ord("A") < 26) & (
        data[starts + 1] < _FIRST_COMBINING_LEAD
    )
    data[starts[should_lowercase]] |= 0x20
    to_split = np.flatnonzero(
        (data[ends - 1] == ord(".")) | (data[ends - 1] == ord(","))
    )
    lead_byte = data[ends[to_split] - 3]
    prev_byte = data[ends[to_split] - 2] | 0x20
    # Split only after a letter: A-Z or U+00C0-U+00FF in either case, excluding U+00D7 and U+00F7.
    to_split = to_split[
        (prev_byte - ord("a") < 26) | ((lead_byte == 0xC3) & (prev_byte != 0xB7))
    ]
    return (
        data,
        np.insert(starts, to_split + 1, ends[to_split] - 1),
        np.insert(ends, to_split, ends[to_split] - 1),
    )


class _PieceCache:
    """Hash table mapping a piece's raw bytes to its token ids. Cleared when full."""

    def __init__(self, tokenizer: Tokenizer, max_token_id: int):
        self._tokenizer = tokenizer
        self._for_plain_words = Tokenizer(tokenizer.model)
        self._for_plain_words.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._keys = np.zeros((_CACHE_SLOTS, _KEY_LANES), "<u8")
        self._places = np.zeros((_CACHE_SLOTS, 2), np.int32)
        self._pool = np.empty(
            _POOL_IDS, np.uint16 if max_token_id < 2**16 else np.uint32
        )
        self._entries = self._pooled = 0

    def encode(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per piece."""
        if self._entries > 0.6 * _CACHE_SLOTS or self._pooled > 0.9 * _POOL_IDS:
            self._keys[:] = 0
            self._entries = self._pooled = 0
        lengths = ends - starts
        keys = np.zeros((len(starts), _KEY_LANES), "<u8")
        for lane in range(_KEY_LANES):
            offset = lane * LANE_BYTES
            rows = np.flatnonzero(lengths > offset) if lane else slice(None)
            keys[rows, lane] = read_lane(
                data, starts[rows] + offset, lengths[rows] - offset
            )

        slots, new_slots = self._find_or_claim(keys)
        padded = (self._keys[new_slots] ^ LANE_OF_SPACES).view(
            f"V{_KEY_LANES * LANE_BYTES}"
        )
        self._places[new_slots] = self._add_to_pool(
            [key.rstrip(b" ") for key in padded.ravel().tolist()]
        )
        self._entries += len(new_slots)

        # Keys hold only a prefix of oversized pieces, so those are re-encoded every time.
        ranges = self._places.take(slots, axis=0)
        oversized = np.flatnonzero(lengths > _KEY_LANES * LANE_BYTES)
        ranges[oversized] = self._add_to_pool(
            [data[starts[i] : ends[i]].tobytes() for i in oversized]
        )
        return self._pool.take(concat_ranges(ranges[:, 0], ranges[:, 1])), ranges[:, 1]

    def _find_or_claim(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find or insert keys by vectorized linear probing. Return their slots and the new ones."""
        slots = (
            mix64(mix64(keys[:, 0] + keys[:, 2]) ^ keys[:, 1]) % _CACHE_SLOTS
        ).astype(np.int64)
        pending = np.arange(len(keys))
        new_slots = [slots[:0]]
        while len(pending):
            stored = self._keys.take(slots[pending], axis=0)
            misses = np.flatnonzero(stored[:, 0] == 0)
            free_slots, first_indices = np.unique(
                slots[pending[misses]], return_index=True
            )
            self._keys[free_slots] = keys[misses[first_indices]]
            stored[misses] = self._keys[slots[pending[misses]]]
            new_slots.append(free_slots)
            stored ^= keys
            collisions = np.flatnonzero(
                (stored[:, 0] | stored[:, 1] | stored[:, 2]) != 0
            )
            pending = pending[collisions]
            keys = keys[collisions]
            slots[pending] = (slots[pending] + 1) % _CACHE_SLOTS
        return slots, np.concatenate(new_slots)

    def _add_to_pool(self, pieces: list[bytes]) -> np.ndarray:
        """Encode pieces into the id pool and return the offset and token count of each."""
        words = np.array([piece.decode(errors="replace") for piece in pieces], object)
        is_plain = np.array(list(map(_PLAIN_WORD.fullmatch, words)), bool)
        ranges = np.empty((len(words), 2), np.int64)
        ranges[is_plain] = self._encode_words(
            self._for_plain_words, words[is_plain].tolist()
        )
        ranges[~is_plain] = self._encode_words(
            self._tokenizer, words[~is_plain].tolist()
        )
        return ranges

    def _encode_words(self, tokenizer: Tokenizer, words: list[str]) -> np.ndarray:
        ids, counts = [], np.zeros(len(words), np.int64)
        for offset in range(0, len(words), _PIECES_PER_CALL):
            chunk = words[offset : offset + _PIECES_PER_CALL]
            encoding = tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            word_indices = np.array(encoding.word_ids, np.int64)
            counts[offset : offset + len(chunk)] = np.bincount(
                word_indices, minlength=len(chunk)
            )
        start, self._pooled = self._pooled, self._pooled + len(ids)
        if self._pooled > len(self._pool):
            self._pool = np.resize(self._pool, self._pooled)
        self._pool[start : self._pooled] = ids
        return np.column_stack([start + counts_to_offsets(counts)[:-1], counts])

"""A size-bounded Bloom filter for pruning rows that cannot match during a scan."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 32 MiB. More hashes than slots raises the false positive rate, which only affects performance.
_MAX_SLOTS = 2**22

# A hash's low bits select its slot. The six bits at each of these offsets select a bit in the slot.
_BIT_OFFSETS = (28, 34, 40, 46, 52, 58)


def broadcast_bloom_filter(materialized_df: DataFrame, hash_col: str) -> Broadcast:
    """Build and broadcast a Bloom filter of 64-bit hashes, for use with `probe_bloom_filter`."""
    n_slots = min(2 ** (2 * materialized_df.count()).bit_length(), _MAX_SLOTS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_col}, {offset}) & 63))"
        for offset in _BIT_OFFSETS
    )
    slot_masks = (
        materialized_df.groupBy(F.pmod(hash_col, F.lit(n_slots)).alias("slot"))
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    slots = np.zeros(n_slots, np.int64)
    slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return materialized_df.sparkSession.sparkContext.broadcast(slots)


def probe_bloom_filter(slots: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes that may be in the filter, with no false negatives."""
    hashes = hashes.view(np.int64)
    indices = np.arange(len(hashes))
    bits = slots[hashes & (len(slots) - 1)]
    for offset in _BIT_OFFSETS:
        hits = np.flatnonzero(((bits >> ((hashes >> offset) & 63)) & 1).astype(bool))
        indices = indices[hits]
        bits = bits[hits]
        hashes = hashes[hits]
    return indices

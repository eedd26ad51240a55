"""Leaving out rows that a join would drop, before they are shuffled.

A filter has a fixed size whatever it was built from: with few keys it spares
nearly all rows without a partner, and with very many it spares none, but it
never drops a row that has one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23


def key_bits(keys: DataFrame, key: str, size: int = BITS) -> np.ndarray:
    """The packed bits, a power of two in number, that the hashes in a long
    column set."""
    bit = F.col(key).bitwiseAND(size - 1) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    packed = np.zeros(size // 8, np.uint8)
    for part, bits in parts.collect():
        packed[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return packed


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be among the keys."""
    place = hashes.view(np.uint64) & np.uint64(8 * len(bits) - 1)
    return (bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def split_rows(frame: DataFrame, bits: np.ndarray, present: bool) -> DataFrame:
    """The rows whose first column, a hash, may be among the keys, or the rest."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = may_hold(bits, batch.column(0).to_numpy(zero_copy_only=False))
            yield batch.filter(pa.array(held == present))

    return frame.mapInArrow(keep, frame.schema)

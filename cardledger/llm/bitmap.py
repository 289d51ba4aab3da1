"""Maps of bits: sets of numbers in a fixed size, small enough for every task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.arrays import mix

#: Bits of a map (16 MB).
BITS = 2**27


def bitmap(bits: DataFrame) -> np.ndarray:
    """The map of ``bits(bit long)``, numbered from 1 to ``BITS``: at most that many bits reach the driver."""
    parts = bits.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")
    )
    found = np.zeros(BITS // 8, np.uint8)
    for part in parts.toLocalIterator():
        begin = (part["part"] - 1) * len(part["bits"])
        found[begin : begin + len(part["bits"])] = np.frombuffer(part["bits"], np.uint8)
    return found


def has_bits(found: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each bit, numbered from 0, is in the map."""
    return (found[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)


def _places(numbers: pa.Array) -> np.ndarray:
    return (mix(numbers.to_numpy(zero_copy_only=False).view(np.uint64)) % np.uint64(BITS)).astype(np.int64)


def maybe_among(rows: DataFrame, numbers: DataFrame, column: str) -> DataFrame:
    """``rows`` without most of those whose ``column``, a long that is never null, isn't in ``numbers``.

    None that is in ``numbers`` is lost. A join after this shuffles few rows in vain.
    """

    @F.arrow_udf("long")
    def bit(values: pa.Array) -> pa.Array:
        return pa.array(_places(values) + 1)

    shared = rows.sparkSession.sparkContext.broadcast(bitmap(numbers.select(bit(column).alias("bit"))))

    @F.arrow_udf("boolean")
    def known(values: pa.Array) -> pa.Array:
        return pa.array(has_bits(shared.value, _places(values)))

    return rows.where(known(column))

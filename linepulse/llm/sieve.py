"""A small bitmap of many numbers, to drop rows without a partner before they are moved for a join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType


class Sieve:
    """A bitmap of whole numbers that drops most rows without a partner before a join.

    It holds every number it was made from, and by chance a few others: the more, the further the numbers
    exceed its largest size of ``SIEVE_BITS``.  The join decides.
    """

    SIEVE_BITS = 1 << 28

    def __init__(self, numbers: DataFrame):
        """``numbers`` has one column of hashes or ids."""
        spark, column = numbers.sparkSession, numbers.columns[0]
        bits = min(self.SIEVE_BITS, 1 << max(15, (16 * numbers.count()).bit_length()))
        place = F.pmod(F.col(column), F.lit(bits)) + 1
        parts = numbers.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        held = np.zeros((bits >> 15, 1 << 12), np.uint8)
        for row in parts.toLocalIterator():
            held[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
        self.held = spark.sparkContext.broadcast(held.ravel())

    def __getstate__(self):
        return self.held

    def __setstate__(self, held):
        self.held = held

    def may_hold(self, numbers: np.ndarray) -> np.ndarray:
        held = self.held.value
        place = numbers.astype(np.int64) & (8 * held.size - 1)
        return (held[place >> 3] >> (place & 7) & 1).astype(bool)

    def passes(self, column: str) -> Column:
        """Whether rows of a table may be held."""
        return F.arrow_udf(lambda numbers: pa.array(self.may_hold(numbers.to_numpy())), BooleanType())(column)

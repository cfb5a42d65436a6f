"""A Bloom filter in built-in functions, applied in a scan so that rows without a partner are not shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod

# A filter has at most this many rows of two longs, whatever it holds. That bounds its broadcast.
_FILTER_SLOTS = 1 << 21


def flag_bloom_matches(rows: DataFrame, known: DataFrame, hashed: str) -> DataFrame:
    """Add ``likely``, which is true for every row whose 64-bit column ``hashed`` occurs in ``known``.

    Up to ten million known hashes, it is true for under one in a hundred of the other rows too.
    That share then rises, which costs work but never a row. The rows must have no column ``slot``
    or ``present``.
    """
    slot = pmod(hashed, lit(_FILTER_SLOTS))
    bloom = known.groupBy(slot.alias("slot")).agg(
        bit_or(_bit_mask(hashed)).alias("present")
    )
    likely = col("present").isNotNull() & (
        col("present").bitwiseAND(_bit_mask(hashed)) == _bit_mask(hashed)
    )
    return rows.join(broadcast(bloom), slot == col("slot"), "left").select(
        *rows.columns, likely.alias("likely")
    )


def _bit_mask(hashed: str) -> Column:
    return expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hashed}, {at}) & 63))"
            for at in (32, 38, 44, 50)
        )
    )

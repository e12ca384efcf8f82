"""Index keys: 8-byte little-endian unsigned 64-bit hashes.

Hashes are kept as the ``bigint`` with the same 64 bits (two's complement),
so values of 2^63 or more are negative. Equality, grouping and shuffles work
on the bigint unchanged; the helpers below convert for display and order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_BYTES = 8
TWO_64 = 18446744073709551616
TWO_63 = Decimal(TWO_64 // 2)
_SIGN_BIT = -(1 << 63)


def byteswap(value: Column) -> Column:
    """Reverse the byte order of a bigint with shifts and masks.

    ``value`` appears eight times in the result, so pass a column reference,
    not a costly expression.
    """
    out = None
    for i in range(8):
        byte = F.shiftright(value, 8 * i).bitwiseAND(F.lit(255))
        part = F.shiftleft(byte, 8 * (7 - i))
        out = part if out is None else out.bitwiseOR(part)
    return out


def key_is_valid(key: Column) -> Column:
    """True for keys of exactly 8 bytes."""
    return F.length(key) == KEY_BYTES


def key_big_endian(key: Column) -> Column:
    """The 8 key bytes read big-endian as a signed bigint.

    ``conv(hex(key), 16, -10)`` parses the 16 hex digits as a signed 64-bit
    number without overflow. Apply it to 8-byte keys only: they always
    parse, and the ``coalesce`` marks the result non-nullable, which keeps
    the optimizer from copying the parse into inferred ``isnotnull`` filters
    of later joins on the hash.
    """
    return F.coalesce(F.conv(F.hex(key), 16, -10).cast("bigint"), F.lit(0).cast("bigint"))


def decode_keys(df: DataFrame, key: str = "hash_key", out: str = "hash") -> DataFrame:
    """Add ``out``, the little-endian hash of the 8-byte ``key`` column.

    Two projections: the big-endian parse runs once per row and the byte
    swap reads its result.
    """
    return (df.withColumn("_key_be", key_big_endian(F.col(key)))
            .withColumn(out, byteswap(F.col("_key_be"))).drop("_key_be"))


def hash_to_unsigned(hash_col: Column) -> Column:
    """The exact unsigned value as decimal(20,0)."""
    as_dec = hash_col.cast("decimal(20,0)")
    return (F.when(hash_col < 0, as_dec + F.lit(Decimal(TWO_64)).cast("decimal(20,0)"))
            .otherwise(as_dec).cast("decimal(20,0)"))


def hash_from_unsigned(value: Column) -> Column:
    """The bigint with the same 64 bits as an unsigned decimal."""
    return F.when(value >= TWO_63, value - F.lit(Decimal(TWO_64))).otherwise(value).cast("bigint")


def hash_to_hex(hash_col: Column) -> Column:
    """16 lower-case hex digits of the unsigned value, most significant first."""
    return F.lower(F.lpad(F.hex(hash_col), 16, "0"))


def unsigned_order_key(hash_col: Column) -> Column:
    """A bigint whose signed order is the unsigned order of the hash."""
    return hash_col.bitwiseXOR(F.lit(_SIGN_BIT))


def key_order_key(hash_col: Column) -> Column:
    """A bigint whose signed order is the byte order of the stored key.

    Keys sort by their little-endian bytes compared as unsigned bytes, so the
    least significant byte of the hash decides first.
    """
    return byteswap(hash_col).bitwiseXOR(F.lit(_SIGN_BIT))

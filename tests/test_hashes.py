"""Key decoding, unsigned forms and native key order."""

import random
import struct

from pyspark.sql import functions as F

from taxhash.functions.hashes import (decode_keys, hash_to_hex, hash_to_unsigned, key_is_valid,
                                      unsigned_order_key)


def test_decode_round_trip(spark):
    rng = random.Random(3)
    keys = [bytes(rng.getrandbits(8) for _ in range(8)) for _ in range(500)]
    keys += [b"\x00" * 8, b"\xff" * 8, b"\x00" * 7 + b"\x80", b"\x01" + b"\x00" * 7]
    df = spark.createDataFrame([(bytearray(k),) for k in keys], "hash_key binary")
    rows = decode_keys(df).select("hash_key", "hash", hash_to_unsigned(F.col("hash")).alias("u"),
                                  hash_to_hex(F.col("hash")).alias("x")).collect()
    for r in rows:
        k = bytes(r.hash_key)
        assert r.hash == struct.unpack("<q", k)[0]
        assert int(r.u) == struct.unpack("<Q", k)[0]
        assert int(r.x, 16) == int(r.u) and len(r.x) == 16


def test_key_length_filter(spark):
    df = spark.createDataFrame([(bytearray(b"\x01" * n),) for n in (0, 4, 7, 8, 9, 16)], "k binary")
    assert [len(r.k) for r in df.where(key_is_valid(F.col("k"))).collect()] == [8]


def test_unsigned_order(spark):
    vals = [0, 1, -1, 2**63 - 1, -(2**63)]
    df = spark.createDataFrame([(v,) for v in vals], "h long")
    got = [r.h for r in df.orderBy(unsigned_order_key(F.col("h"))).collect()]
    assert got == sorted(vals, key=lambda v: v % 2**64)


def test_scaled_bound_counts_exact_edges(spark, tmp_path):
    """Hashes at 2^64 / scaled edges; made-up index rows."""
    from decimal import Decimal

    from builders import mrow, prow, write_folder, T0
    from taxhash.plans.index import hash_scaled_bound_check

    below, above, top = 18446744073709551, 18446744073709552, 2**64 - 1   # 2^64 / 1000 = ...551.616
    folder = write_folder(
        spark, str(tmp_path / "bound"),
        [(1, "/x/idx", True, T0)],
        [mrow(1, 0, "GX_1.1 a"), mrow(1, 1, "GX_2.1 b")],
        [prow(1, 5, 0), prow(1, below, 0), prow(1, above, 0), prow(1, above, 1), prow(1, top, 1),
         prow(1, top, 1)],
        {"tax/a.csv": ["ident,domain", "GX_1.1,d__A"]})
    row = hash_scaled_bound_check(spark, folder).collect()[0]
    assert (row.source, row.scaled, row.keys, row.above_bound) == ("idx", 1000, 4, 2)
    assert row.bound == Decimal(below) and row.max_hash == Decimal(top)

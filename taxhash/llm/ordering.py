"""Running totals over sorted rows, however many rows a group has.

Rows are dealt out by ranges of their order, so that a large group spans many
parts of about equal size. Totals are summed up inside each part and then
raised by those of earlier parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxhash.llm.storage import stored

# ``at`` holds the part in its high bits, as monotonically_increasing_id does.
PART_BITS = 33


def in_order(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """The rows, written once, with ``at``: a number that rises in the given order, with gaps."""
    return stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), name)


def running(rows: DataFrame, group: list[str], sums: dict[str, Column] | None = None, xors: dict[str, Column] | None = None) -> DataFrame:
    """Add running sums and exclusive ors within each group, the row itself included.

    ``rows`` come from ``in_order`` by an order that starts with ``group``,
    whose values are not null in groups of several rows.
    """
    rows = rows.withColumn("part", F.shiftright("at", PART_BITS))
    totals = {n: F.sum(c) for n, c in (sums or {}).items()} | {n: F.bit_xor(c) for n, c in (xors or {}).items()}
    inside = Window.partitionBy("part", *group).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("part", *group).agg(*[total.alias(n) for n, total in totals.items()])
              .select("part", *group, *[(F.sum if n in (sums or {}) else F.bit_xor)(n).over(earlier).alias(f"{n} before") for n in totals])
              .where(F.col(f"{next(iter(totals))} before").isNotNull()))
    joined = (rows.select("*", *[total.over(inside).alias(n) for n, total in totals.items()])
              .join(F.broadcast(before), ["part", *group], "left"))    # at most one group of each part began in an earlier one
    for n in totals:
        earlier_total = F.coalesce(F.col(f"{n} before"), F.lit(0))
        joined = joined.withColumn(n, F.col(n) + earlier_total if n in (sums or {}) else F.col(n).bitwiseXOR(earlier_total)).drop(f"{n} before")
    return joined.drop("part")

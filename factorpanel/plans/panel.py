"""Factor panels built from order lines: supplier nation by year, and part by year.

Roles: capital = sum of extended price in whole cents, labor = sum of quantity,
product = number of lines, per (supplier nation, ship year).

The lines are aggregated per (supplier, year) *before* the join to ``supplier``:
sums and counts compose, so the join sees one row per supplier and year instead of
one per line, and the partial aggregation combines map-side, which also absorbs a
supplier that holds a large share of the lines.  The join itself is an equi-join
whose strategy adaptive execution picks from the measured size of each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.functions.numeric import round_half_away


def _line_measures(lineitem: DataFrame, entity: str) -> DataFrame:
    return lineitem.where(F.col("l_shipdate").isNotNull() & F.col(entity).isNotNull()).select(
        F.col(entity),
        F.year("l_shipdate").alias("year"),
        round_half_away(F.col("l_extendedprice") * F.lit(100.0), 0).cast("bigint").alias("cents"),
        F.col("l_quantity"),
    )


def _sum_lines(lines: DataFrame, keys: list[str]) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.sum("cents").alias("capital"),
        F.sum("l_quantity").alias("labor"),
        F.count(F.lit(1)).alias("product"),
    )


def part_panel(lineitem: DataFrame) -> DataFrame:
    """``(entity, year, capital, labor, product)`` per part and ship year: a panel with many entities.

    One partial aggregation on (part, year); no join.  Lines without a part or a
    ship date are left out.
    """
    lines = _line_measures(lineitem, "l_partkey").withColumnRenamed("l_partkey", "entity")
    return _sum_lines(lines, ["entity", "year"])


def supplier_nation_panel(lineitem: DataFrame, supplier: DataFrame) -> DataFrame:
    """``(entity, year, capital, labor, product)`` per supplier nation and ship year.

    Lines without a supplier or a ship date are left out; suppliers of no known nation
    form the entity NULL; NULL measures are skipped in the sums; every line counts,
    repeated keys included.
    """
    per_supplier = _sum_lines(_line_measures(lineitem, "l_suppkey"), ["l_suppkey", "year"])
    nations = supplier.select(F.col("s_suppkey").alias("l_suppkey"), F.col("s_nationkey").alias("entity"))
    joined = per_supplier.join(nations, "l_suppkey", "inner")
    return joined.groupBy("entity", "year").agg(
        F.sum("capital").alias("capital"),
        F.sum("labor").alias("labor"),
        F.sum("product").alias("product"),
    )

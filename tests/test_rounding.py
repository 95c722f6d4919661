"""Rounding rules against an exact reference on values at and next to .x5 boundaries."""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from factorpanel.functions.numeric import nearest_int, round_half_away


def _r(x: float, digits: int) -> float:
    # scale in double first, then round the exact binary value half away from zero
    scaled = x * 10.0**digits
    rounded = Decimal(scaled).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    return float(rounded) / 10.0**digits if digits else float(rounded)


def _values(n: int = 4000) -> list[float]:
    rng = random.Random(7)
    out = [0.44999999999999996, 104.5, -104.5, 2.5, 3.5, -0.04, 1.25, 12.499999999999998, 0.0, -0.0]
    for _ in range(n):
        base = rng.randint(-20000, 20000) / 20.0  # multiples of 0.05
        out.append(base)
        out.append(math.nextafter(base, math.inf))
        out.append(math.nextafter(base, -math.inf))
    return out


def test_round_half_away_and_nearest_int(spark):
    values = _values()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    rows = df.select(
        "i", round_half_away("x", 0).alias("r0"), round_half_away("x", 1).alias("r1"), nearest_int("x").alias("w")
    ).collect()
    assert len(rows) == len(values)
    for r in rows:
        x = values[r["i"]]
        assert r["r0"] == _r(x, 0), (x, r["r0"])
        assert r["r1"] == _r(x, 1), (x, r["r1"])
        assert r["w"] == round(x), (x, r["w"])


def test_round_then_cast_keeps_both_steps(spark):
    df = spark.createDataFrame([(41.46,), (42.54,), (92.54,), (128.52,)], "x double")
    out = [r[0] for r in df.select(nearest_int(round_half_away(F.col("x"), 1))).collect()]
    assert out == [42, 42, 92, 128]

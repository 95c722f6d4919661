"""Repairing the series codes of a feed, and setting aside the rows that can't be used.

A feed writes some codes with hyphens, spaces around them or in lower case.  Once the codes are alike, a
value's versions under all spellings compete for the latest.  What can't be used isn't dropped in silence: it
goes to a quarantine table as it was delivered, with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorpanel.operators.revisions import CURRENT_COLUMNS, KEY, VERSION, ambiguous_versions, latest_versions
from factorpanel.session import dealt_by

NO_YEAR = "no year"
TIED = "different rows share the latest revision"


def conformed_code(code: str = "series_code") -> Column:
    """The code without hyphens, then without white space at its ends, and with a-z in upper case."""
    trimmed = F.regexp_replace(F.replace(F.col(code), F.lit("-"), F.lit("")), r"^\s+|\s+$", "")
    letters = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(trimmed, letters, letters.upper())


def conform_observations(feed: DataFrame) -> DataFrame:
    """The current value of every series under its conformed code, by the rules of :func:`latest_versions`."""
    return latest_versions(feed.withColumn("series_code", conformed_code()))


def quarantined_observations(feed: DataFrame) -> DataFrame:
    """The feed's rows that :func:`conform_observations` can't use, as delivered, with ``conformed_code`` and ``reason``.

    These are all rows without a year, and the rows that share the latest stamp of a key but differ.
    """
    coded = feed.select(*CURRENT_COLUMNS, conformed_code().alias("conformed_code"))
    tied = ambiguous_versions(coded.withColumn("series_code", F.col("conformed_code")))
    tied = tied.withColumnRenamed("series_code", "conformed_code")
    on = ["conformed_code", *KEY[1:], VERSION]
    rows = dealt_by(coded, *on).join(tied, on, "left_semi").withColumn("reason", F.lit(TIED))
    return coded.where(F.col("year").isNull()).withColumn("reason", F.lit(NO_YEAR)).unionByName(rows)

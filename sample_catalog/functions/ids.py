"""Record-key arithmetic: ``M`` plus a number zero-padded to eight digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_number(c: Column, prefix: str = "M") -> Column:
    """The number of a well-formed key (the prefix and digits only), else null.

    Keys that do not match are ignored rather than poisoning a maximum.
    """
    pattern = "^" + prefix + r"([0-9]+)\z"
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1).cast("decimal(38,0)"))


def format_id(n: Column, prefix: str = "M", digits: int = 8) -> Column:
    """``prefix`` followed by ``n`` zero-padded to at least ``digits`` digits.

    Unlike ``lpad``, a longer number is never truncated.
    """
    text = n.cast("decimal(38,0)").cast("string")
    return F.concat(
        F.lit(prefix),
        F.when(F.length(text) < digits, F.lpad(text, digits, "0")).otherwise(text),
    )

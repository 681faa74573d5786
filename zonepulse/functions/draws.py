"""Reproducible random draws: a uniform number per (seed, purpose, key).

A draw is the first 8 hex digits of an MD5 digest of the seed, a purpose tag
and the row's key, divided by 2^32.  It depends only on those values, never on
partitioning or task order, so reruns and retried tasks draw the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A draw in [0, 1) keyed by ``keys``."""
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(purpose), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(float(2**32))

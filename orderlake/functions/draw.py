"""Seeded, partitioning-independent pseudo-random draws.

``draw(seed, field, i, m)`` is the integer value of the first eight hex digits
of md5('<seed>:<field>:<i>'), modulo ``m``. It depends only on its arguments,
so a generated table is the same on any partitioning and in any engine that
has md5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int | str, field: str, i: str | Column, m: int) -> Column:
    key = F.concat(F.lit(f"{seed}:{field}:"), (F.col(i) if isinstance(i, str) else i).cast("string"))
    head = F.substring(F.md5(key), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("bigint"), F.lit(m))

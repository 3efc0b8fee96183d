"""User-agent derivations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def device_family(agent: Column) -> Column:
    """A short Android device family, or ``0`` when the agent names none.

    With p the 1-based position of the first ``ndroid``, the family is the 12
    characters from p - 1 with commas trimmed off both ends, when p > 1.
    """
    p = F.instr(agent, "ndroid")
    return F.when(p > 1, F.btrim(F.substring(agent, p - 1, 12), F.lit(","))).otherwise(F.lit("0"))

"""Sums of doubles that come out the same, to the last bit, in whatever order the rows are added."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Numbers are split at 2^-10 into whole units and a rest, which is kept down to 2^-52.
_UNIT, _REST = 2.0 ** 10, 2.0 ** 42


def exact_parts(number: Column) -> Column:
    """A finite double as a whole number of 2^-52, ready to be summed as DECIMAL(38,0).

    Digits below 2^-52, which only numbers under 1 have, are cut off.
    """
    scaled = number * _UNIT
    rest = scaled % 1
    wide = F.lit(int(_REST)).cast("decimal(14,0)")
    return ((scaled - rest).cast("decimal(24,0)") * wide + (rest * _REST).cast("long")).cast("decimal(38,0)")


def as_double(parts: Column) -> Column:
    """The double nearest to a sum of ``exact_parts``."""
    return parts.cast("double") / (_UNIT * _REST)


def exact_sum(number: Column) -> Column:
    """``sum`` whose result does not depend on how the rows are split or ordered; NULL if all are NULL."""
    return as_double(F.sum(exact_parts(number)))

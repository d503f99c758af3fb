"""Scalar value helpers: coordinate rounding, percent text, blank tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's Unicode-aware white space class: space, tab, line breaks and other
# Unicode white space characters.
_BLANK_PATTERN = r"(?U)^\s*$"
_EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"


def round4(c: Column) -> Column:
    """Round to 4 decimals, half away from zero, on the shortest decimal text of the double.

    Spark's ``round`` on a double rounds its shortest decimal representation, so
    48.97915 gives 48.9792 and -8.00005 gives -8.0001; null and NaN pass through and
    -0.0 becomes 0.0. It goes through a decimal number per value, so plain double
    arithmetic (floor of |x| * 10000 + 0.5, divided by 10000, which IEEE division
    rounds correctly) is used instead wherever it gives the same result: everywhere
    except near a tie, where the scaled value's fraction is within 1e-6 of one half,
    and for magnitudes above 1e4, where the product's own error could reach that
    margin. Those values take Spark's ``round``; coordinates lie well inside the bound.
    """
    scaled = F.abs(c) * F.lit(10000.0)
    near_tie = F.abs(scaled - F.floor(scaled) - F.lit(0.5)) < F.lit(1e-6)
    quick = F.signum(c) * F.floor(scaled + F.lit(0.5)) / F.lit(10000.0) + F.lit(0.0)
    return F.when(F.isnan(c) | near_tie | (F.abs(c) > F.lit(1e4)), F.round(c, 4)).otherwise(quick)


def percent_text(ratio_percent: Column) -> Column:
    """A double percentage as its shortest round-trip text followed by ' %'."""
    return F.concat(ratio_percent.cast("string"), F.lit(" %"))


def is_blank(c: Column) -> Column:
    """True for a string that is empty or holds only white space."""
    return c.rlike(_BLANK_PATTERN)


def trim_space(c: Column) -> Column:
    """Strip leading and trailing white space, Unicode white space included."""
    return F.regexp_replace(c, _EDGE_SPACE_PATTERN, "")


def country_code(c: Column) -> Column:
    """Country text trimmed and upper-cased; empty or null gives null."""
    cleaned = F.upper(trim_space(c))
    return F.when(cleaned != "", cleaned)

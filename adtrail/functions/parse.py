"""Lenient number parsing, as Column expressions.

Raw log fields are text.  A field that does not parse as a number becomes 0 instead of failing
the job, and the accepted grammar is that of the JVM's integer and double parsers, so
``' 12'`` is a valid double but not a valid int.

Spark's own casts use the same parsers with two extras, which are undone here:
* an int cast also accepts blanks and control characters around the digits;
* a double cast also accepts ``inf``, ``infinity`` and ``nan`` in any case, where the JVM
  takes only ``Infinity`` and ``NaN``.
Both checks are cheap character tests; the pattern match runs only for the rare non-finite
doubles, so parsing stays a plain cast on the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the JVM trims around a double: everything up to and including the space.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"
_LOOSE_SPECIAL = r"(?i)^[+-]?(inf|infinity|nan)\z"
_JVM_SPECIAL = r"^[+-]?(Infinity|NaN)\z"


def _unpadded(c: Column) -> Column:
    """True when the first and last characters are printable: above the space, and not DEL."""
    first, last = F.ascii(c), F.ascii(F.substring(c, -1, 1))
    return (first > 32) & (first != 127) & (last > 32) & (last != 127)


def parses_as_int(c: Column) -> Column:
    """True for text that is a 32-bit int."""
    return F.coalesce(c.try_cast("int").isNotNull() & _unpadded(c), F.lit(False))


def lenient_int(c: Column) -> Column:
    """Parse text as a 32-bit int; anything else, an out-of-range value included, gives 0."""
    value = c.try_cast("int")
    return F.when(value.isNotNull() & _unpadded(c), value).otherwise(F.lit(0))


def _loosely_spelled(c: Column, value: Column) -> Column:
    """True for a ``value`` that only a lenient cast takes for infinite or not a number."""
    non_finite = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
    text = F.regexp_replace(c, _EDGE_CONTROL, "")
    return non_finite & text.rlike(_LOOSE_SPECIAL) & ~text.rlike(_JVM_SPECIAL)


def parses_as_double(c: Column) -> Column:
    """True for text that is a double, surrounding blanks allowed."""
    value = c.try_cast("double")
    return value.isNotNull() & ~_loosely_spelled(c, value)


def lenient_double(c: Column) -> Column:
    """Parse text as a double with surrounding blanks allowed; anything else gives 0.0."""
    value = c.try_cast("double")
    return (F.when(value.isNull(), F.lit(0.0))
            .when(_loosely_spelled(c, value), F.lit(0.0))
            .otherwise(value))

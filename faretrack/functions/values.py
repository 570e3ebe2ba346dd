"""Null and number handling at table boundaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point and fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A number as text: plain decimal with an optional exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Blanks that surround values in raw files.
BLANKS = " \t\r\n\f\u000b"


def nan_to_null(c: Column) -> Column:
    """NaN becomes null so that it can neither pass a comparison nor poison a mean."""
    return F.nanvl(c, F.lit(None).cast("double"))


def strip_blanks(text: Column) -> Column:
    return F.btrim(text, F.lit(BLANKS))


def parse_plain_decimal(text: Column) -> Column:
    """Text that is wholly a plain decimal number after trimming, as a double; else null."""
    trimmed = strip_blanks(text)
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.try_cast("double"))

"""Tolerant number parsing for lab values and vital signs.

Lab attributes and readings are free text (' 7.30 ', '>300', '7,32', 'NaN').
Only plain decimal or exponent notation, after trimming spaces, is a number;
everything else is null. The pattern is applied before the cast because a
plain cast would also accept 'NaN', 'Infinity' and suffixes like '7.2d'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or exponent notation with an optional sign: '7', '7.3', '.5', '7.', '1e3'.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_number(text: Column) -> Column:
    """Text as a double when it is a plain number after trimming spaces, else null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def comparable_parts(text: Column) -> tuple[Column, Column]:
    """A reading value split into the two parts used to decide whether two readings agree.

    Two values agree when both are numbers and equal as numbers ('80' and
    '80.0'), or when neither is a number and their texts are equal, a blank
    text counting as null. Comparing both parts with null-safe equality gives
    exactly that rule.
    """
    number = parse_number(text)
    exact = F.when(number.isNull() & (F.trim(text) != ""), text)
    return number, exact

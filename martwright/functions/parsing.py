"""Strict text-to-type parsers for landed CSV fields.

``try_cast`` alone is too lenient for landed files: it accepts date-only and
``T``-separated timestamps and rounds ``1.005`` to ``1.01``.  Each parser first
checks the text against the accepted shape, then casts; anything else is NULL.
Regular expressions use ``[0-9]`` so that only ASCII digits pass.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions._cols import col

# Accepted shapes of the landed text fields.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
AMOUNT_TEXT = r"^\s*(-?[0-9]+(\.[0-9]{0,2})?)\s*$"
TIMESTAMP_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"


def _shaped(text: Column, pattern: str, target: str) -> Column:
    # One regular-expression pass: a text that does not match extracts as empty, which casts to NULL.
    return F.regexp_extract(text, pattern, 1).try_cast(target)


def parse_bigint(text: "Column | str") -> Column:
    """Signed integer text (spaces allowed around it) within bigint range."""
    return _shaped(col(text), INTEGER_TEXT, "bigint")


def parse_int(text: "Column | str") -> Column:
    """Signed integer text within int range; ``2.0`` is not an integer."""
    return _shaped(col(text), INTEGER_TEXT, "int")


def parse_amount(text: "Column | str", target: str = "decimal(10,2)") -> Column:
    """Plain decimal text with at most two fraction digits that fits ``target``."""
    return _shaped(col(text), AMOUNT_TEXT, target)


def parse_timestamp(text: "Column | str") -> Column:
    """``Y-M-D h:m:s`` text naming a real moment, as ``timestamp_ntz``."""
    t = col(text)
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))

"""Hashed keys for dimensions and change history."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions._cols import col

# Text that stands for a NULL part of a hashed surrogate key.  It is the
# placeholder of the widely used dbt_utils surrogate-key convention, kept so
# keys hash to the same values as tables built that way.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: "Column | str") -> Column:
    """Lower-case hex MD5 of the values as text joined by ``-``; NULLs use a placeholder."""
    parts = [F.coalesce(col(c).cast("string"), F.lit(NULL_KEY_TEXT)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def scd_id(key: "Column | str", updated_at: "Column | str") -> Column:
    """Version id: MD5 of the key as text, ``|`` and the update time as ``YYYY-MM-DD HH:MM:SS``."""
    key_text = F.coalesce(col(key).cast("string"), F.lit(""))
    time_text = F.coalesce(F.date_format(col(updated_at), "yyyy-MM-dd HH:mm:ss"), F.lit(""))
    return F.md5(F.concat(key_text, F.lit("|"), time_text))

"""Unicode-aware whitespace handling. Spark's built-in ``trim`` only removes ASCII spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The BOM is not whitespace, so a line that starts with it is not a valid quote.
BYTE_ORDER_MARK = "\ufeff"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace from ``text``, preserving nulls."""
    text = F.col(text) if isinstance(text, str) else text
    # Fast path: most text starts and ends in printable ASCII, and checking is far cheaper than
    # trimming.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def is_blank(text: Column | str) -> Column:
    """Check whether ``text`` is empty or contains only whitespace."""
    return F.btrim(text, F.lit(WHITESPACE)) == ""


def extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the stripped ``text`` if it fully matches ``pattern``, otherwise an empty string."""
    padding = r"\p{IsWhite_Space}*+"
    return F.regexp_extract(text, rf"\A{padding}({pattern}){padding}\z", 1)

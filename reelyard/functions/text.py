"""String normalization and comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelyard.functions.columns import as_column
from reelyard.vocabulary import MISSING_TOKENS, UNKNOWN

# The characters with Unicode's White_Space property. Spark's built-in trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
ANY_SPACE = r"\p{IsWhite_Space}*+"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def match_key(title: Column | str) -> Column:
    """Build a trimmed, lowercase join key for matching titles across sources."""
    return F.lower(strip(title))


def is_present(text: Column | str) -> Column:
    """Check that a string is neither null nor empty. The result is never null, so it is safe to negate."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def is_known(label: Column | str) -> Column:
    """Build a filter that excludes null and "Unknown" labels (case-insensitive)."""
    return F.lower(label) != UNKNOWN.lower()


def missing_to_null(text: Column | str) -> Column:
    """Replace empty strings and common missing-value markers with null."""
    text = as_column(text)
    return F.when(~text.isin(*MISSING_TOKENS), text)

"""Text cleaning for the match columns.

``trim`` only removes U+0020, while the loaded text carries tabs, carriage returns and
no-break spaces. These helpers use the Unicode White_Space property, which covers space, tab,
CR, LF, no-break space and the other separators. Stripping runs on every text of every ball, so it
looks at the first and last character only and trims where one of them is white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One character with the Unicode White_Space property.
WHITE_SPACE = r"\p{IsWhite_Space}"

# All characters with that property.
WHITE_SPACE_CHARACTERS = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_white_space(value: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    padded = F.left(value, F.lit(1)).isin(*WHITE_SPACE_CHARACTERS) | F.right(value, F.lit(1)).isin(*WHITE_SPACE_CHARACTERS)
    return F.when(padded, F.btrim(value, F.lit(WHITE_SPACE_CHARACTERS))).otherwise(value)


def strip_quotes_and_space(value: Column) -> Column:
    """Remove every ``"``, then leading and trailing Unicode white space."""
    return strip_white_space(F.replace(value, F.lit('"'), F.lit("")))


def has_padding(value: Column) -> Column:
    """The value starts or ends with Unicode white space; NULL gives False."""
    return F.coalesce(value.rlike(rf"^{WHITE_SPACE}|{WHITE_SPACE}$"), F.lit(False))

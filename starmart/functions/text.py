"""Text expressions.

Exports pad values with many kinds of white space (tabs, newlines, no-break
and ideographic spaces).  Spark's ``trim`` only removes the ASCII space, so
trimming here strips an explicit character set from both ends with ``btrim``,
which runs inside whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of text values: the Unicode White_Space
# property (U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000) plus the information separators
# U+001C-U+001F.  This is exactly the set for which Python's str.isspace()
# is true.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"  # tab, line feed, vertical tab, form feed, carriage return
    "\u001c\u001d\u001e\u001f"  # file, group, record and unit separators
    "\u0020\u0085\u00a0\u1680"  # space, next line, no-break space, ogham space mark
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"  # en quad .. hair space
    "\u2028\u2029\u202f\u205f\u3000"  # line/paragraph separators, narrow no-break, math, ideographic space
)


def strip_ws(col) -> Column:
    """Remove leading and trailing white space; null stays null, case is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def has_padding(col) -> Column:
    """True when a text value starts or ends with white space (null for null)."""
    c = F.col(col) if isinstance(col, str) else col
    return strip_ws(c) != c

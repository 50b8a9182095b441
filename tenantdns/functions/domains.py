"""Domain-name cleaning as the normalizer reports names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a name: every code point up to U+0020
# (controls, tab, newline, space).
EDGE_BLANKS = "".join(chr(c) for c in range(0x21))


def clean_domain(qname: Column) -> Column:
    """Clean a logged query name.

    Steps, in this order: drop one final ``.``; strip characters up to U+0020 at
    both ends; then, if a comma remains, drop trailing empty comma pieces and keep
    the last piece (not trimmed again). Search-domain forms such as
    ``db._udp.loc,example.org.`` therefore reduce to ``example.org``. Case and
    inner blanks are kept; NULL stays NULL. Only plain string functions are used,
    no regular expressions.
    """
    no_dot = F.when(qname.endswith("."), qname.substr(F.lit(1), F.length(qname) - 1)).otherwise(qname)
    trimmed = F.btrim(no_dot, F.lit(EDGE_BLANKS))
    return F.substring_index(F.rtrim(trimmed, F.lit(",")), ",", -1)


def compared_name(qname: Column) -> Column:
    """The cleaned name as reports compare it: without case (A to Z), outer blanks and final dots."""
    name = F.ltrim(F.rtrim(clean_domain(qname), F.lit(EDGE_BLANKS + ".")), F.lit(EDGE_BLANKS))
    return F.translate(name, ascii_uppercase, ascii_lowercase)

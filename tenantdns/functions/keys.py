"""Integer keys parsed from text identifiers without failing on bad input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIGNED_INT = r"^[+-]?[0-9]+\z"
_PADDED_INT = r"^[ \t\n\f\r]*([+-]?[0-9]+)[ \t\n\f\r]*\z"


def parse_int64(text: Column) -> Column:
    """A decimal 64-bit integer, blanks around it ignored; NULL otherwise."""
    digits = F.regexp_extract(text, _PADDED_INT, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def origin_key(origin: Column, dtype) -> Column:
    """Join key of a log's origin id: integral ids as is, text parsed as above."""
    from pyspark.sql.types import IntegralType

    if isinstance(dtype, IntegralType):
        return origin.cast("bigint")
    return parse_int64(origin)


def org_key(org_id: Column) -> Column:
    """The org id as a 32-bit decimal integer, 0 when it is not one."""
    parsed = F.when(org_id.rlike(_SIGNED_INT), org_id.try_cast("int"))
    return F.coalesce(parsed, F.lit(0))


def strict_org_key(org_id: Column) -> Column:
    """The org id as a 32-bit integer; a value that is not one fails the query."""
    parsed = F.when(org_id.rlike(_SIGNED_INT), org_id.try_cast("int"))
    return F.when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("tenant directory orgId is not an integer: "), F.coalesce(org_id, F.lit("NULL"))))
    ).cast("int")

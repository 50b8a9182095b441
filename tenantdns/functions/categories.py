"""Decoding of hexadecimal content-category masks.

A mask is an unbounded hexadecimal number in which bit ``i`` set means category
``i``. Masks are wider than 150 bits, beyond both BIGINT and DECIMAL(38), so the
decoder works digit by digit: the digits are read least significant first, each
turns into its value through its character code, and a constant table gives the
set bits of each of the 16 values, shifted by four per digit. That costs one
lookup per hex digit rather than string work per bit.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX = r"^[0-9a-fA-F]+\z"


def is_hex_mask(mask: Column) -> Column:
    """True when the mask is one or more hex digits with no sign, prefix or blank."""
    return F.coalesce(mask.rlike(_HEX), F.lit(False))


# Set bits of each hex digit value 0..15, in ascending order.
DIGIT_BITS = tuple(tuple(b for b in range(4) if (v >> b) & 1) for v in range(16))


def _digit_bits() -> Column:
    return F.array(*[F.array(*[F.lit(b) for b in bits]).cast("array<int>") for bits in DIGIT_BITS])


def _digit_value(d: Column) -> Column:
    code = F.ascii(d)
    return code - F.when(code <= 57, F.lit(48)).otherwise(F.lit(87))


def decode_mask_full(mask: Column) -> Column:
    """Ascending positions of every set bit; NULL for a missing or malformed mask."""
    digits = F.split(F.reverse(F.lower(mask)), "")
    values = F.transform(digits, _digit_value)
    table = _digit_bits()
    bits = F.flatten(F.transform(
        values, lambda v, i: F.transform(F.element_at(table, v + 1), lambda b: b + i * 4)))
    return F.when(is_hex_mask(mask), bits)


def drop_top_two(bits: Column) -> Column:
    """Remove the highest set bit and the one below it, as the established output format does."""
    # The array is a lambda's argument here, so that it is made once and not for each of its bits.
    return F.element_at(F.transform(F.array(bits), lambda all_bits: F.filter(
        all_bits, lambda i: i < F.element_at(all_bits, -1) - 1)), 1)


def decode_mask(mask: Column, drop_top_bits: bool = True) -> Column:
    """Category ids of a mask, by default losing the two highest set bits.

    The loss keeps the established output format, in which the two most
    significant binary digits of every mask are dropped; ``drop_top_bits=False``
    gives the corrected, full list.
    """
    full = decode_mask_full(mask)
    return drop_top_two(full) if drop_top_bits else full

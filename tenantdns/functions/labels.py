"""Output labels and rendered output lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_MODES = ("type_label", "origin_id")


def _text(c: Column) -> Column:
    # A NULL part prints as the four letters 'null', as string concatenation would.
    return F.coalesce(c.cast("string"), F.lit("null"))


def identity_label(type_id: Column, label: Column, origin_id: Column, mode: str = "type_label") -> Column:
    """``originTypeId|label`` in type-label mode, or the raw origin id in origin-id mode."""
    if mode == "type_label":
        return F.concat(_text(type_id), F.lit("|"), _text(label))
    if mode == "origin_id":
        return _text(origin_id)
    raise ValueError(f"label mode must be one of {LABEL_MODES}, not {mode!r}")


def render_line(*fields: Column) -> Column:
    """Join fields with commas: no header, quoting or escaping."""
    return F.concat_ws(",", *[_text(f) for f in fields])

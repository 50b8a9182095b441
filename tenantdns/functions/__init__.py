"""Column expressions for the normalizer's per-value rules.

Each function takes and returns a Spark ``Column``; none runs Python per row, so
the expressions stay inside whole-stage code generation where Spark allows it.
"""

from tenantdns.functions.domains import clean_domain
from tenantdns.functions.categories import decode_mask, decode_mask_full, is_hex_mask
from tenantdns.functions.times import (
    decode_tai64n,
    event_time_text,
    hour_start,
    tai64n_label,
)
from tenantdns.functions.verdicts import (
    BLOCKING_VERDICTS,
    PROXY_CATEGORY,
    PROXY_VERDICTS,
    blocked_flag,
)
from tenantdns.functions.keys import org_key, parse_int64, strict_org_key
from tenantdns.functions.labels import identity_label, render_line

__all__ = [
    "BLOCKING_VERDICTS",
    "PROXY_CATEGORY",
    "PROXY_VERDICTS",
    "blocked_flag",
    "clean_domain",
    "decode_mask",
    "decode_mask_full",
    "decode_tai64n",
    "event_time_text",
    "hour_start",
    "identity_label",
    "is_hex_mask",
    "org_key",
    "parse_int64",
    "render_line",
    "strict_org_key",
    "tai64n_label",
]

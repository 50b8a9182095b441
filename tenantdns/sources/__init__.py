"""Readers for DNS logs and the identity, tenant and exclusion directories."""

from tenantdns.sources.logs import (
    LOG_COLUMNS,
    TEXT_FIELD_COUNT,
    parse_text_lines,
    read_log_lines,
    read_parquet_logs,
    read_text_logs,
    text_log_fields,
)
from tenantdns.sources.directories import (
    exclusions_beside,
    read_table,
    scan_exclusions,
    scan_identities,
    scan_tenants,
)
from tenantdns.sources.tables import TableSet

__all__ = [
    "LOG_COLUMNS",
    "TEXT_FIELD_COUNT",
    "TableSet",
    "exclusions_beside",
    "parse_text_lines",
    "read_log_lines",
    "read_parquet_logs",
    "read_table",
    "read_text_logs",
    "scan_exclusions",
    "scan_identities",
    "scan_tenants",
    "text_log_fields",
]

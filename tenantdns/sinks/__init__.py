"""Writers and read-back of the normalizer's outputs: per-tenant files and metric tables."""

from tenantdns.sinks.deliveries import CommitConflict, Deliveries
from tenantdns.sinks.files import (
    REJECT_SUFFIX,
    merge_data_files,
    read_data_lines,
    read_rejects,
    run_id,
    write_run_files,
)
from tenantdns.sinks.manifest import output_manifest
from tenantdns.sinks.metric_table import merge_metric_history, read_metric_points, write_metric_points

__all__ = [
    "CommitConflict",
    "Deliveries",
    "REJECT_SUFFIX",
    "merge_data_files",
    "merge_metric_history",
    "output_manifest",
    "read_data_lines",
    "read_metric_points",
    "read_rejects",
    "run_id",
    "write_metric_points",
    "write_run_files",
]

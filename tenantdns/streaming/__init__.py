"""Structured Streaming forms of the normalizer.

Spark keeps the running state (collapsed keys, windows, seen rows) in its
checkpointed state store. Each micro-batch's updated results go to a changelog
table, one partition per batch id, written with dynamic partition overwrite so a
batch replayed after a failure replaces its own output. The current result is
the latest version of every key in the changelog.
"""

from tenantdns.streaming.beacons import current_beacon_alerts, start_beacon_alerts

__all__ = [
    "current_beacon_alerts",
    "start_beacon_alerts",
]

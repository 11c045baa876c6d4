"""fleetlake: Spark jobs for a vehicle-health and sales data platform.

Raw telemetry, service, registry, dealer and sales feeds are cleaned, validated,
quarantined, enriched, summarised and published as partitioned Parquet tables,
using only Spark's DataFrame and SQL APIs.
"""

__version__ = "0.1.0"

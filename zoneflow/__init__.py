"""zoneflow: a three-zone sales-event pipeline on Spark.

Pushed JSON sales records are decoded, checked and normalized, the broken
ones set aside, the rest landed as JSON lines in a raw zone, curated into
Parquet partitioned by region with exact decimal amounts, totalled, and
served through Spark SQL. The same transformations run in batch and on
Structured Streaming.

Subpackages:
    functions  column expressions (payload decoding, strict JSON, decimals)
    operators  DataFrame transformations (records, standardize, aggregate, audit)
    sources    zone readers and writers (raw JSON lines, curated and summary Parquet)
    plans      jobs, catalog registration, saved queries, views, table-level queries
    streaming  record stream, ingest, incremental curation, running totals
"""

__version__ = "0.1.0"

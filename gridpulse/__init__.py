"""gridpulse: Spark-native ingest and analytics for substation sensor telemetry.

Readings and heartbeats arrive as JSON payloads on a record topic (key, value,
topic, partition, offset, timestamp, timestampType). The package decodes them
under three contracts (SQL rows, time-series points, keyed rows), routes bad
records to quarantine with a reason, delivers every micro-batch to its stores,
and runs the audits and analytics a telemetry team needs on top.

Everything is expressed with the DataFrame API, so Catalyst plans it and the
same transforms serve batch backfills and Structured Streaming.
"""

__version__ = "0.1.0"

"""Cluster-telemetry analytics on Spark.

Raw metric lines and node/shift specification records arrive as broker
messages.  The library parses them, tags every sample with its node's group
and the weekly work shift it falls in, and publishes two views from the same
DataFrame transforms: a daily batch view of hourly statistics and a
real-time view of enriched samples kept current by Structured Streaming.
Both views are served by node and time.
"""

UNASSIGNED = "Sin Asignar"  # label the batch view shows for a missing group or shift

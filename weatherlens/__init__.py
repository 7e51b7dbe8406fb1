"""weatherlens: weather observation ingest and reporting on Spark.

Batch and Structured Streaming jobs share the same DataFrame functions:
fetch responses are archived, validated and flattened into observation rows,
landed as CSV, and reported per location and tumbling window.
"""

__version__ = "0.1.0"

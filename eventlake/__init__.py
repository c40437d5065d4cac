"""eventlake: the activity feed of fraud-review tools as a date-partitioned Parquet lake.

Records of the feed (Kafka layout) are routed by event type, flattened into fixed
tables with card tokens and normalised times, and written per topic next to a raw
archive, in batch or as a checkpointed stream. Analysis, quality and monitoring jobs
run on the same DataFrame transforms. See the README for the layout and usage.
"""

__version__ = "0.1.0"

"""Structured Streaming jobs that update tables incrementally as files arrive.

No job uses a watermark, because late data must never be dropped. State bounded by the number of
pumps or drivers is kept in Spark's state store. State that grows with history is kept in
partitioned Parquet, where each micro-batch reads and rewrites only the affected partitions.
"""

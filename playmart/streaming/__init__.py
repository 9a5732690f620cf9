"""Structured Streaming jobs that update warehouse tables with exactly-once semantics.

Events may arrive days late and must still be counted, so no watermark could safely evict state.
These jobs therefore keep no state on the executors. Each micro-batch is reduced first and then
merged with only the affected partitions of the target table.
"""

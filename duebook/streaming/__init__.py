"""Structured Streaming jobs over the ledger's change feed.

Changes can arrive days late, out of order and more than once, and none may be dropped. The jobs
therefore use no watermark, so Spark's state store would grow without bound. Instead, each job
persists its state in partitioned tables, and each micro-batch reads only the affected partitions
and updates only the affected results.
"""

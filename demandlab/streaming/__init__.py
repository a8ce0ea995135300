"""Structured Streaming jobs: line upserts, running monthly totals, the demand panel and incremental report ingest.

Every stream writes each micro-batch to its own folder named after the batch id
(``batch=<id>``), overwriting that folder, so a batch that is replayed after a
restart rewrites the same rows instead of adding copies.  The checkpoint keeps
source offsets and aggregation state; the readers in each module fold the batch
folders into the current table.  ``compact_*`` writes the folded table as a
snapshot beside the batches, and later reads fold only that snapshot and the
batches written after it, so reads do not grow with the age of the stream.
"""

__all__ = [
]

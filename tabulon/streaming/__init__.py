"""Continuous versions of the lending change batches (Structured Streaming, foreachBatch).

Each micro-batch writes its results under a folder named by its batch id and then
a commit marker; a replayed batch rewrites only its own folders, and the next batch
reads the state of the last committed one.  Progress lives in the query's
checkpoint folder, so a stopped job resumes after its last completed batch.
"""

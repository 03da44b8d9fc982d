"""Structured Streaming jobs: change-log ingest, table replicas and a dimension kept current.

Every job reads its source with ``readStream`` and a checkpoint, and writes each
micro-batch with ``foreachBatch`` under its batch id with a dynamic partition
overwrite. A replayed batch therefore rewrites exactly the same output, and a
restart from the checkpoint leaves the result unchanged.
"""

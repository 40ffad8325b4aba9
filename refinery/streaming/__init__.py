"""Structured Streaming jobs: continuous ingest of landing rows and document files.

Every stream reads an append-only folder with a declared schema and records its
progress in a checkpoint folder, so a restart resumes after the last committed
micro-batch. Each micro-batch is written by ``foreachBatch`` into its own
``_batch=<id>`` partition with dynamic partition overwrite: a batch replayed
after a failure replaces its own output instead of adding a second copy.
"""

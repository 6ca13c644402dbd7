"""Incremental versions of the click roll-up and the raw receipt ingest.

Both use Structured Streaming over a file source with ``foreachBatch``:
each micro-batch writes its output to a folder named after its batch id,
replacing that folder, so a batch replayed after a failure overwrites its
own earlier attempt and nothing is counted twice. The checkpoint records
which files were consumed, so a restart resumes where it stopped.
"""

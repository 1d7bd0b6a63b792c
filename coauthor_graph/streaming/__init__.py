"""Restartable Structured Streaming jobs over landed pages and requests.

Every job here follows one pattern. The source is a file stream (a landing
folder), progress is kept in the query's checkpoint folder, and each
micro-batch is written by ``foreachBatch`` to its own ``batch=<id>`` folder
with overwrite. A batch that is replayed after a failure rewrites the same
folder with the same rows, so restarts neither lose nor repeat output.
Jobs with state (the growing dictionary, running totals) read the state
left by earlier batches only, which keeps a replay idempotent.
"""

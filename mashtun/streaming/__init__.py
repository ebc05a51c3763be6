"""Continuous versions of the cleaning job and the style-keyed table.

Both read a landing folder with Structured Streaming and process each
micro-batch with ordinary batch operators in ``foreachBatch``. Every batch
writes only folders named after its batch id, so a batch replayed after a
stop overwrites its own earlier attempt: no row is lost or repeated.
"""

"""Structured Streaming jobs that keep derived tables current as rows arrive.

Each stream folds micro-batches into stored state with ``foreachBatch``.  The
stream's checkpoint records source progress; the state store records which
batch ids it already holds, so a batch replayed after a restart is skipped and
nothing is lost or applied twice.  Every fold is a ``max``/``min``/``sum``
merge, so the final state does not depend on arrival order or batching.
"""

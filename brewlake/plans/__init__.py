"""Pipelines (bronze -> silver -> gold -> checks -> event), replays, merges and
the runnable jobs that read stored tables and apply the operators."""

"""Structured Streaming forms of the jobs.

Each function starts a streaming query from a folder that new files land in,
keeps its progress in ``checkpoint_dir`` and writes to a table folder, so a
stopped query restarts where it left off: file sources remember which files
were read, file sinks and per-batch-id writes make replays idempotent, and
keyed state lives in the state store under the checkpoint.

By default queries run with ``availableNow`` (drain what is there, then stop);
pass ``trigger`` to run continuously instead.
"""

"""Structured Streaming jobs: continuous ingestion and incremental history refresh.

Each job reads landed files with the file source (every file eligible,
whatever its modification time) and writes each micro-batch's output to its
own ``batch_id=N`` folder in overwrite mode, so a micro-batch replayed after a
failure replaces its own output.  The file source's checkpoint keeps the
progress, so a restart processes no file twice.
"""

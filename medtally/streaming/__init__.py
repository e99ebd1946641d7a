"""Structured Streaming jobs.

The jobs use no watermarks, because late-arriving reports are always valid. Each job checkpoints to its
store, resumes from that checkpoint, and processes batches idempotently.
"""

"""Structured Streaming jobs over folders of landed files.

Each job reads a folder as a file stream, keeps its progress in a checkpoint
folder (so a stopped job resumes without re-reading a file), and writes to a
sink whose writes are idempotent per micro-batch: a batch replayed after a crash
overwrites its own output instead of adding to it.
"""

"""Structured Streaming jobs: upkeep of the corpus and scores as review versions arrive.

Every stream reads with a declared schema, keeps its progress and per-key
state in a checkpoint folder under the shared output folder, and writes each
micro-batch to a folder named by its batch id. A replayed batch after a
restart overwrites its own folder, so nothing is lost or counted twice.
"""

"""Structured Streaming jobs. Each reads a table incrementally and restarts without data loss or duplicates.

Late rows must not be dropped, so watermarks cannot be used to bound a state store. State lives in the output tables
instead: each micro-batch is written by key or committed with its batch ID, which makes replays idempotent.
"""

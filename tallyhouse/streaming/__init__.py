"""Structured Streaming jobs that update tables from files arriving in a landing directory.

Late events are never dropped, so there are no watermarks. State that only needs a lookup by key is
kept in Spark's state store. State that must be corrected or read by other jobs is persisted in tables.
"""

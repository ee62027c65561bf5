"""Text corpus preparation for language models: filtering, deduplication, scanning, tokenising and archiving.

The operators take DataFrames and column names. ``jobs`` applies them to a source directory. Nothing else
in the library depends on this package.
"""

"""Warehouse jobs that apply the operators to specific sources and tables.

Functions that take a ``Warehouse`` are individual load steps for a scheduler to call. Functions that take
``(spark, source_dir)`` run a job end to end from the raw sources, writing any intermediate tables it needs.
"""

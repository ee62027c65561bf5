"""Operators for graphs in which nodes are neighbours if they share a group, such as a film or a device.

The input is a membership table with ``node`` and ``group`` columns. Groups may be of any size.
"""

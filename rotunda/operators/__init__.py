"""Reusable DataFrame operators. Columns and rules are passed as arguments, so they work on any table.

All operators assume the data may be skewed, with a single key holding a large share of the rows.
"""

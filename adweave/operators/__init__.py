"""Generic distributed operators with no advertising-specific logic.

All are designed for skewed data, where a single key may account for a third of the rows.
"""

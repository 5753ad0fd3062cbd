"""Analyses expressed as DataFrame transformations. They do not read input paths or publish output.

Plans that reuse an intermediate result materialize it in the shared scratch directory, so they
execute part of their work eagerly when called.
"""

"""Spark ML models for clicks, prices, interest segments, lookalikes and person linkage.

Each takes a model directory, which must be new, saves its model there and predicts with it.
"""

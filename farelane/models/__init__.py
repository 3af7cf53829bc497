"""Fare, demand and location models.

Each model is trained on aggregates bounded by the number of locations and time periods, so training
scans the trips a small, fixed number of times.
"""

"""Ingest, validate and report on taxi trips with Spark."""

__version__ = "0.1.0"

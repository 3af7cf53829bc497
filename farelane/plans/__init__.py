"""Batch jobs that load, maintain and publish tables, and end-to-end pipelines built from them."""

"""Structured Streaming jobs.

Every job takes a checkpoint directory and returns its started query. By default it processes the
available data and stops; with an ``interval`` it keeps running. Restarting from the same checkpoint
neither loses nor duplicates rows. No job drops late data unless it is given a watermark.
"""

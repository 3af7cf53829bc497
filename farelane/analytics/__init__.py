"""Time series, fare, route and location analytics over the stored trips."""

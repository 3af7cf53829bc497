"""Query entry points that run the models on the trips stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from farelane.models import anomalies, demand, regions, stands, tariff
from farelane.sources.archive import stored_trips


def predict_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fares for trips from April 2013 onward using a tariff fitted to earlier trips."""
    return tariff.predict_fares(stored_trips(spark, data_dir))


def forecast_hourly_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly pickups in the busiest cells for June 2013 from the preceding months."""
    return demand.forecast_hourly_rides(stored_trips(spark, data_dir))


def cluster_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickups into twelve proposed taxi stand locations."""
    return stands.cluster_pickups(stored_trips(spark, data_dir))


def travel_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group grid cells into regions so that trips tend to start and end in the same region."""
    return regions.detect_travel_regions(stored_trips(spark, data_dir))


def unusual_trip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's anomaly score from its fare, distance, locations and time."""
    return anomalies.score_trip_anomalies(stored_trips(spark, data_dir))

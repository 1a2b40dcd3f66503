"""Machine learning queries, each of which trains and applies a model in a single call."""

from pyspark.sql import DataFrame, SparkSession

from wheeltrack.models.anomalies import score_vehicles
from wheeltrack.models.lane_profiles import cluster_lane_profiles
from wheeltrack.models.speed_forecast import forecast_lane_speeds
from wheeltrack.models.stuck_risk import predict_stuck_risk
from wheeltrack.models.vehicle_type import predict_vehicle_types
from wheeltrack.queries import inputs
from wheeltrack.sources.tables import read_table


def lane_speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each lane's five-minute mean speed over the last quarter of the recording."""
    return forecast_lane_speeds(inputs.read_vehicles(spark, data_dir))


def stuck_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk that a halted vehicle becomes stuck, for held-out vehicles."""
    return predict_stuck_risk(inputs.read_vehicles(spark, data_dir))


def lane_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster lanes by their speed profile over time."""
    return cluster_lane_profiles(inputs.read_vehicles(spark, data_dir))


def vehicle_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the types of held-out vehicles from their movement."""
    return predict_vehicle_types(read_table(spark, data_dir, "trace_lines"))


def trajectory_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score vehicles for anomalies that rule-based audits miss, e.g. shared ids or wrong units."""
    return score_vehicles(inputs.read_vehicles(spark, data_dir))

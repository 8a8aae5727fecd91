"""Queries that train a model on the landing tables and apply it."""

from pyspark.sql import DataFrame, SparkSession

from tabloom.models import anomaly, foods, forecast, indoor_label
from tabloom.queries.defaults import TRAINING_END, read_valid_readings
from tabloom.sources.landing import read_landed
from tabloom.workspace import run_folder


def indoor_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an indoor classifier and score readings that are unlabelled or past the training cutoff."""
    return indoor_label.predict_indoor(
        read_valid_readings(spark, data_dir), TRAINING_END
    )


def room_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to forecast each room's next daily mean indoor temperature."""
    return forecast.forecast_room_means(
        read_valid_readings(spark, data_dir), TRAINING_END
    )


def reading_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each room's baseline temperature by hour and season, and flag anomalous readings."""
    model_path = run_folder(spark, "reading_anomaly_model")
    return anomaly.find_faults(read_valid_readings(spark, data_dir), model_path)


def calorie_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute calories with a model trained on fat, carbohydrate and protein."""
    return foods.impute_calories(
        read_landed(spark, data_dir, "nutrition_files"), TRAINING_END
    )


def food_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group foods into six clusters by their proportions of fat, carbohydrate and protein."""
    return foods.cluster_foods(read_landed(spark, data_dir, "nutrition_files"))

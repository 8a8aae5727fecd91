"""Calorie imputation and food clustering based on fat, carbohydrate and protein content."""

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, isnotnull, least, lit

from tabloom.functions.times import start_of_day
from tabloom.models.features import LinearModel, to_training_examples
from tabloom.operators.projection import filter_not_null, has_rows
from tabloom.plans.nutrition import COLUMN_NAMES, read_foods, with_amounts
from tabloom.workspace import checkpoint_df

MACRONUTRIENTS = {
    "total-fat": "fat_share",
    "carb": "carb_share",
    "protein": "protein_share",
}
_MACRONUTRIENT_COLUMNS = [COLUMN_NAMES[cell] for cell in MACRONUTRIENTS]


def _grams() -> list[Column]:
    return [col(name) for name in _MACRONUTRIENT_COLUMNS]


def _get_complete_foods(files: DataFrame, *extra_cells: str) -> DataFrame:
    """Return the foods with numeric values for all three macronutrients."""
    cells = [*MACRONUTRIENTS, *extra_cells]
    return filter_not_null(
        with_amounts(read_foods(files, *cells), *cells), *_MACRONUTRIENT_COLUMNS
    ).drop("cells")


def fit_calories(foods: DataFrame) -> LinearModel | None:
    """Regress ``calories_total`` on the three macronutrients; the relationship is nearly linear."""
    if not has_rows(foods):
        return None
    training_df = to_training_examples(foods, _grams(), col("calories_total"))
    return LinearModel.fit(
        LinearRegression(regParam=1e-6, solver="normal"), training_df
    )


def predicted_calories(model: LinearModel | None) -> Column:
    """Return the predicted calories floored at zero, or null if there is no model."""
    return (
        greatest(model.score(_grams()), lit(0.0)) if model else lit(None).cast("double")
    )


def impute_calories(files: DataFrame, train_before: dt.date) -> DataFrame:
    """Train on foods with known calories received before ``train_before`` and predict the rest."""
    foods = checkpoint_df(_get_complete_foods(files, "calories_total"))
    is_training = isnotnull("calories_total") & (
        col("received_at") < start_of_day(train_before)
    )
    predicted = predicted_calories(fit_calories(foods.filter(is_training))).alias(
        "predicted_calories"
    )
    return foods.filter(~is_training).select(
        "file_id", "food_no", "calories_total", predicted
    )


def cluster_foods(files: DataFrame, n_clusters: int = 6, n_init: int = 2) -> DataFrame:
    """Compute each food's fat, carbohydrate and protein shares and assign a ``cluster`` from them.

    K-means can hit a poor local optimum, so it runs ``n_init`` times and the lowest-cost fit wins.
    """
    grams = _grams()
    total = sum(grams)
    shares = [
        (amount / total).alias(name)
        for amount, name in zip(grams, MACRONUTRIENTS.values())
    ]
    valid_foods = _get_complete_foods(files).filter((least(*grams) >= 0) & (total > 0))
    foods = checkpoint_df(valid_foods.select("file_id", "food_no", *shares))
    features = array(*MACRONUTRIENTS.values())
    has_distinct_points = foods.agg(F.min(features) != F.max(features)).first()[0]
    if not has_distinct_points:
        return foods.withColumn("cluster", lit(0))

    features_df = foods.withColumn("features", array_to_vector(features))
    models = [
        KMeans(k=n_clusters, seed=seed, maxIter=1000, predictionCol="cluster").fit(
            features_df
        )
        for seed in range(n_init)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")

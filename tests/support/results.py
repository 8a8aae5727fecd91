"""Expected result schemas for queries that have no reference SQL to derive them from."""

from pyspark.sql import DataFrame

RESULT_SCHEMAS = {
    "pets_flatten": "birth_year string, fav_food string, name string, photo string, species string",
    "nutrition_flatten": (
        "calories_fat string, calories_total string, carb string, cholesterol string,"
        " fiber string, mfr string, minerals_ca string, minerals_fe string, name string,"
        " protein string, saturated_fat string, serving string, sodium string, total_fat string,"
        " vitamins_a string, vitamins_c string, other_cells array<string>"
    ),
    "flatten_files_run": (
        "output string, files bigint, refused_files bigint, records bigint, rows_written bigint,"
        " header string"
    ),
    "document_validation": (
        "source string, file_id bigint, status string, records bigint, detail string"
    ),
    "pet_records": (
        "file_id bigint, pet_no int, name string, species string, birth_year int, photo string,"
        " fav_foods array<string>"
    ),
    "pet_lines_flatten": (
        "line_id bigint, food_no int, birth_year string, fav_food string, name string,"
        " photo string, species string"
    ),
    "pet_field_drift": (
        "field_name string, json_type string, pets bigint, files bigint,"
        " first_seen timestamp_ntz, last_seen timestamp_ntz, flattened boolean"
    ),
    "pets_redelivery_merge": (
        "file_path string, file_id bigint, birth_year string, fav_food string, name string,"
        " photo string, species string"
    ),
    "pet_top_foods": "species string, place int, food string, pets bigint",
    "pet_food_sets": "foods array<string>, pets bigint, support double",
    "nutrition_cells": (
        "file_id bigint, food_no int, cell_name string, cell_value string, times_set int"
    ),
    "nutrition_column_catalog": (
        "cell_name string, position int, foods bigint, filled bigint, numbers bigint,"
        " first_seen timestamp_ntz"
    ),
    "nutrition_unit_audit": (
        "tag string, units string, amounts bigint, least double, mean double, greatest double"
    ),
    "xml_deep_flatten": "file_id bigint, path string, depth int, node_value string",
    "nutrition_typed_load": (
        "file_id bigint, food_no int, name string, mfr string, serving double,"
        " calories_total double, calories_fat double, total_fat double, saturated_fat double,"
        " cholesterol double, sodium double, carb double, fiber double, protein double,"
        " vitamins_a double, vitamins_c double, minerals_ca double, minerals_fe double"
    ),
    "nutrient_percentile_trim": (
        "nutrient string, amounts bigint, p05 double, p95 double, kept bigint, mean_kept double"
    ),
    "maker_calorie_extremes": (
        "kind string, place int, mfr string, foods bigint, mean_calories double"
    ),
    "nutrition_daily_value_share": (
        "file_id bigint, food_no int, nutrient string, amount double, daily_value double,"
        " percent double"
    ),
    "sensor_csv_analysis": (
        "output string, place int, id string, room_id string, noted_date string, temp double,"
        " out_in string"
    ),
    "sensor_csv_ingest": (
        "file_id bigint, record_no int, id string, room_id string, noted_date string,"
        " temp string, out_in string"
    ),
    "sensor_csv_validation": (
        "file_id bigint, status string, records bigint, bad_times bigint, bad_temps bigint,"
        " first_bad_record int, detail string"
    ),
    "csv_header_union": (
        "column_name string, position int, files bigint, filled_cells bigint, empty_cells bigint"
    ),
    "room_adjusted_daily_mean": "day date, readings bigint, mean_temp double, adjusted_temp double",
    "sigma_clip_readings": (
        "room_id string, readings bigint, kept bigint, rounds int, mean_temp double,"
        " min_temp double, max_temp double"
    ),
    "approx_percentile_trim": "temps bigint, p05 double, p95 double, kept bigint",
    "approx_monthly_percentiles": (
        "room_id string, month date, temps bigint, p05 double, p50 double, p95 double"
    ),
    "approx_daily_distinct": (
        "day date, readings bigint, distinct_ids bigint, distinct_rooms bigint"
    ),
    "csv_to_table_refresh": (
        "id string, room_id string, noted_date date, temp decimal(38,10), out_in string"
    ),
    "sensor_redelivery_merge": (
        "file_path string, file_id bigint, record_no int, id string, room_id string,"
        " noted_at timestamp_ntz, temp double, label string"
    ),
    "stream_pets_flatten": (
        "file_id bigint, pet_no int, food_no int, birth_year string, fav_food string,"
        " name string, photo string, species string"
    ),
    "stream_nutrition_flatten": "file_id bigint, food_no int, cell_name string, cell_value string",
    "stream_csv_ingest": (
        "file_id bigint, record_no int, id string, room_id string, noted_at timestamp_ntz,"
        " temp double, label string"
    ),
    "indoor_label_classifier": (
        "id string, room_id string, noted_at timestamp_ntz, temp double, label string,"
        " p_indoor double, predicted string"
    ),
    "room_temperature_forecast": (
        "room_id string, day date, actual_temp double, previous_temp double, forecast_temp double"
    ),
    "reading_anomaly_model": (
        "id string, room_id string, label string, noted_at timestamp_ntz, temp double,"
        " expected_temp double, score double, faulty boolean"
    ),
    "calorie_imputation": (
        "file_id bigint, food_no int, calories_total double, predicted_calories double"
    ),
    "food_clusters": (
        "file_id bigint, food_no int, fat_share double, carb_share double, protein_share double,"
        " cluster int"
    ),
}


def run(query, spark, dataset) -> DataFrame:
    """Run a query on a dataset, assert that its schema is as expected, and return the result."""
    result_df = query(spark, dataset.path)
    assert (
        ", ".join(map(" ".join, result_df.dtypes)) == RESULT_SCHEMAS[query.__name__]
    ), result_df.dtypes
    return result_df

"""DuckDB SQL equivalents of the tip model's feature table and its summary statistics."""

from cabrank.plans.tips.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES

TIP_FEATURE_ROWS = """
SELECT passenger_count, trip_distance, pulocationid::VARCHAR AS pulocationid,
       dolocationid::VARCHAR AS dolocationid, payment_type::VARCHAR AS payment_type,
       fare_amount, tolls_amount, tip_amount
FROM yellow_trips WHERE coalesce(fare_amount, 0) <> 0"""

_NUMERIC_STATISTICS = [
    f"""SELECT '{name}' AS feature, min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value,
               avg({name}) AS mean_value, stddev_samp({name}) AS stddev_value, NULL::BIGINT AS category_count,
               count(*) - count({name}) AS null_count
        FROM labelled"""
    for name in NUMERIC_FEATURES
]
_CATEGORY_STATISTICS = [
    f"SELECT '{name}', NULL, NULL, NULL, NULL, count(DISTINCT {name}), count(*) - count({name}) FROM labelled"
    for name in CATEGORICAL_FEATURES
]

TIP_FEATURE_STATISTICS = f"""
WITH labelled AS ({TIP_FEATURE_ROWS} AND tip_amount IS NOT NULL)
{" UNION ALL ".join(_NUMERIC_STATISTICS + _CATEGORY_STATISTICS)}"""

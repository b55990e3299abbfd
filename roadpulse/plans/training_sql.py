"""DuckDB reference queries for `training` jobs that do not fit a model."""

from roadpulse.plans import steps_sql as steps

TRAINING_MOMENTS = f"""
WITH {steps.ARCHIVE_FEATURES}, {steps.PAIRS},
by_first AS (
    SELECT horizon, [1, {steps.FEATURE_LIST}, label] AS numbers, unnest(range(13)) AS i FROM pairs
)
SELECT horizon, i::INTEGER AS i, j::INTEGER AS j, sum(numbers[i + 1] * numbers[j + 1]) AS sum_product
FROM (SELECT *, unnest(range(i, 13)) AS j FROM by_first)
GROUP BY ALL
"""

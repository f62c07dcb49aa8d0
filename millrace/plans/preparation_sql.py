"""DuckDB SQL equivalents of the jobs in :mod:`millrace.plans.preparation`."""

from itertools import combinations

from millrace.plans.common_sql import NUMS, PROFILES_CTE, CLEAN_ROWS_CTE, TIMES

INGEST_BATCH = f"WITH {CLEAN_ROWS_CTE} SELECT * FROM clean"

PROFILE_COLUMNS = f"""
WITH {CLEAN_ROWS_CTE}, {PROFILES_CTE}
SELECT batch_no, feature, n_rows, n_unique, 100 * n_missing / n_rows AS pct_missing,
       100 * n_top / n_rows AS pct_top,
       CASE WHEN feature LIKE 'time%' OR feature LIKE 'num%' THEN 'double' ELSE 'string' END AS dtype
FROM profiles
"""

SCREEN_COLUMNS = f"""
WITH {CLEAN_ROWS_CTE}, {PROFILES_CTE}
SELECT batch_no, feature, reason, reason IS NOT NULL AS dropped FROM profiles
"""

DETECT_TIME_COLUMN = f"""
WITH {CLEAN_ROWS_CTE},
spans AS (
    SELECT batch_no, feature, count(*) - count(value) AS n_missing, max(value) - min(value) AS span_seconds,
           coalesce(n_missing = 0 AND span_seconds > 0 AND span_seconds <= 172800, false) AS eligible
    FROM clean UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(TIMES)}))
    GROUP BY batch_no, feature
)
SELECT *, eligible AND feature = min(feature) FILTER (eligible) OVER (PARTITION BY batch_no) AS chosen
FROM spans
"""

DOWNCAST_NUMERIC = f"""
WITH {CLEAN_ROWS_CTE},
ranges AS (
    SELECT feature, min(value) AS low, max(value) AS high, bool_and(value = floor(value)) AS whole
    FROM clean UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(NUMS)})) GROUP BY feature
)
SELECT feature, low AS min_value, high AS max_value,
       CASE WHEN whole AND low > -128 AND high < 127 THEN 'tinyint'
            WHEN whole AND low > -32768 AND high < 32767 THEN 'smallint'
            WHEN whole AND low > -2147483648 AND high < 2147483647 THEN 'int'
            WHEN whole AND low > -pow(2, 63) AND high < pow(2, 63) THEN 'bigint'
            WHEN greatest(-low, high) < 3.4028234663852886e38 THEN 'float'
            ELSE 'double' END AS narrow_type
FROM ranges
"""

SPLIT_LABELLED = f"""
WITH {CLEAN_ROWS_CTE}
SELECT row_id, batch_no, CASE WHEN label IS NULL THEN 'score' ELSE 'train' END AS side, label,
       * EXCLUDE (row_id, batch_no, label, time_3, num_6, num_7, cat_7, num_4, cat_6)
FROM clean
"""

_PAIR_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT {pair_no} AS pair_no, '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n_rows,
               corr({a} - (SELECT min({a}) FROM clean), {b} - (SELECT min({b}) FROM clean)) AS correlation
        FROM clean WHERE {a} IS NOT NULL AND {b} IS NOT NULL
        HAVING count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1"""
    for pair_no, (a, b) in enumerate(combinations(TIMES + NUMS, 2))
)

TOP_CORRELATIONS = f"""
WITH {CLEAN_ROWS_CTE}
SELECT row_number() OVER (ORDER BY round(abs(correlation), 10) DESC, pair_no)::INT AS place, * EXCLUDE (pair_no)
FROM ({_PAIR_CORRELATIONS}) QUALIFY place <= 5
"""

SIZE_TIERS = f"""
WITH {CLEAN_ROWS_CTE},
classes AS (
    SELECT batch_no, count(*) FILTER (label = 0) AS n0, count(*) FILTER (label = 1) AS n1
    FROM clean GROUP BY batch_no
)
SELECT batch_no, least(n0, n1) + least(greatest(n0, n1), 100 * least(n0, n1)) AS n_balanced,
       (n_balanced / 10000) * (n_cat / 10) / sqrt(time_budget / 600) AS size_score,
       CASE WHEN size_score < 20 THEN 1 WHEN size_score < 50 THEN 2 WHEN size_score < 120 THEN 3
            WHEN size_score < 180 THEN 4 ELSE 5 END AS tier,
       [10, 10, 6, 2, 2][tier] AS window_batches,
       [0.6, 0.6, 0.6, 0.8, 0.85][tier]::DOUBLE AS count_rate,
       [0.5, 0.45, 0.382, 0.25, 0.25][tier]::DOUBLE AS recency_rate,
       [0.5, 0.6, 0.6, 0.3, 0.3][tier]::DOUBLE AS target_rate,
       [0, 0, 0, 0.15, 0][tier]::DOUBLE AS skip_rate,
       tier <= 3 AS use_folds
FROM (
    SELECT *, (SELECT n_cat FROM dataset_info) AS n_cat, (SELECT time_budget FROM dataset_info) AS time_budget
    FROM classes
)
"""

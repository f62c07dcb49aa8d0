"""DuckDB SQL fragments shared by the reference queries for the tabular jobs."""

TIMES = [f"time_{i}" for i in range(4)]
NUMS = [f"num_{i}" for i in range(8)]
CATEGORIES = [*(f"cat_{i}" for i in range(8)), "mv_0", "mv_1"]
COLUMNS = [*TIMES, *NUMS, *CATEGORIES]

# All rows joined to their labels, with NaN replaced by null.
# Uses isfinite because DuckDB would optimise isnan away based on Parquet statistics.
CLEAN_ROWS_CTE = f"""
clean AS (
    SELECT row_id, batch_no,
           {", ".join(f"CASE WHEN isfinite({column}) THEN {column} END AS {column}" for column in TIMES + NUMS)},
           {", ".join(CATEGORIES)}, label
    FROM batch_rows
    LEFT JOIN (SELECT DISTINCT row_id, label FROM batch_labels WHERE label IS NOT NULL) USING (row_id)
)"""

_VALUE_GROUPS = " UNION ALL ".join(
    f"""SELECT batch_no, '{column}' AS feature, {column} IS NULL AS missing, count(*) AS n
        FROM clean GROUP BY batch_no, {column}"""
    for column in COLUMNS
)

# Profile statistics per batch and column, with the reason for dropping the column, if any.
PROFILES_CTE = f"""
profiles AS (
    SELECT batch_no, feature, sum(n)::BIGINT AS n_rows, count(*) FILTER (NOT missing) AS n_unique,
           coalesce(sum(n) FILTER (missing), 0) AS n_missing, max(n) AS n_top,
           CASE WHEN n_missing = n_rows THEN 'empty'
                WHEN n_missing = 0 AND n_unique = 1 THEN 'constant'
                WHEN n_missing * 100000 > n_rows * 99999 THEN 'sparse'
                WHEN n_top * 100000 > n_rows * 99999 THEN 'dominated' END AS reason
    FROM ({_VALUE_GROUPS}) GROUP BY batch_no, feature
)"""


def share(*keys: str) -> str:
    """Return SQL for the fraction of the batch's rows that match the current row on all ``keys``."""
    return f"count(*) OVER (PARTITION BY batch_no, {', '.join(keys)}) / count(*) OVER (PARTITION BY batch_no)"


def smoothed_encoding_sql(n: str, mean: str, prior: str) -> str:
    """Return SQL for a target encoding smoothed towards the prior."""
    return f"{prior} + ({mean} - {prior}) / (1 + exp((20 - {n}) / 10))"

"""DuckDB reference queries for the pruning and parameter count jobs in :mod:`millrace.plans.compression`."""

_MATRIX = "checkpoint_id, matrix"

# One row per cell, with the matrix's row count and the cell's magnitude rank within its column.
_CELLS_CTE = f"""
flat AS (
    SELECT {_MATRIX}, row_no, unnest(cells) AS cell, generate_subscripts(cells, 1) AS col_no FROM weight_rows
),
placed AS (
    SELECT *, count(*) OVER (PARTITION BY {_MATRIX}, col_no) AS n_rows,
           row_number() OVER (PARTITION BY {_MATRIX}, col_no ORDER BY abs(cell), row_no) AS place
    FROM flat
)"""

_PRUNED_ROW_EXPRS = """
list(CASE WHEN place <= k THEN 0 ELSE cell END::FLOAT ORDER BY col_no) AS cells,
(count(*) FILTER (place <= k))::INT AS n_pruned"""

PRUNE_BY_COLUMN = f"""
WITH {_CELLS_CTE}
SELECT {_MATRIX}, row_no, {_PRUNED_ROW_EXPRS} FROM (SELECT *, 7 * n_rows // 10 AS k FROM placed) GROUP BY ALL
"""

PRUNE_GLOBAL = f"""
WITH {_CELLS_CTE},
kept AS (
    SELECT *, count(*) OVER (PARTITION BY {_MATRIX}) // 4 AS k,
           row_number() OVER (PARTITION BY {_MATRIX} ORDER BY cell, row_no, col_no) > k AS by_value,
           row_number() OVER (PARTITION BY {_MATRIX} ORDER BY abs(cell), row_no, col_no) > k AS by_size
    FROM flat
)
SELECT {_MATRIX}, row_no, list(by_value::INT ORDER BY col_no) AS signed_mask,
       list(by_size::INT ORDER BY col_no) AS magnitude_mask
FROM kept GROUP BY ALL
"""

BALANCE_PRUNE_PLANS = """
WITH given AS (
    SELECT trial_id, slot::INT AS slot, [3, 1, 4, 4][slot % 4 + 1] AS size,
           coalesce(json_extract_string(params, '$.pt' || slot), 'vanilla') AS method,
           coalesce(json_extract_string(params, '$.pr' || slot)::DOUBLE, 0.5) AS given_rate
    FROM (SELECT *, unnest(range(48)) AS slot FROM prune_trials)
)
SELECT trial_id, slot, method, given_rate,
       given_rate * 0.3 / (sum(given_rate * size) OVER (PARTITION BY trial_id) / 144) AS scaled_rate,
       least(scaled_rate, 1) AS keep_rate
FROM given
"""

PRUNE_TO_BUDGET = f"""
WITH {_CELLS_CTE},
kinds(kind, slot_group) AS (
    VALUES ('query', 0), ('key', 0), ('value', 0), ('attn_out', 1), ('intermediate', 2), ('output', 3)
),
rates AS (
    SELECT checkpoint_id, 'layer.' || slot // 4 || '.' || kind || '.weight' AS matrix, keep_rate
    FROM ({BALANCE_PRUNE_PLANS}) JOIN kinds ON slot % 4 = slot_group
    JOIN (SELECT checkpoint_id, min(trial_id) AS trial_id FROM weight_rows GROUP BY ALL) USING (trial_id)
    WHERE method = 'vanilla'
)
SELECT {_MATRIX}, row_no, keep_rate, {_PRUNED_ROW_EXPRS}
FROM (SELECT *, floor(round((1 - keep_rate) * n_rows, 9)) AS k FROM placed LEFT JOIN rates USING ({_MATRIX}))
GROUP BY ALL
"""

PARAMETER_CENSUS = f"""
WITH {_CELLS_CTE}
SELECT {_MATRIX}, count(DISTINCT row_no) AS n_rows, max(col_no)::INT AS n_cols, count(*) AS n_params,
       count(*) FILTER (cell = 0) AS n_zeros,
       (sum(n_params) OVER (PARTITION BY checkpoint_id))::BIGINT AS checkpoint_params,
       (sum(n_zeros) OVER (PARTITION BY checkpoint_id))::BIGINT AS checkpoint_zeros
FROM flat GROUP BY {_MATRIX}
"""

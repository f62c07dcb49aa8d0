"""DuckDB SQL equivalents of the jobs in :mod:`millrace.plans.features`."""

from collections.abc import Sequence
from itertools import combinations

from millrace.plans.common_sql import (
    CATEGORIES,
    NUMS,
    PROFILES_CTE,
    CLEAN_ROWS_CTE,
    TIMES,
    share,
    smoothed_encoding_sql,
)

_RANKED_CATEGORIES = ["cat_0", "cat_1", "cat_2", "cat_3", "mv_0", "cat_4"]

# As-of join each row to the previous labelled batch and that batch's mean label.
_SOURCE_BATCH_CTE = """
priors AS (SELECT batch_no, avg(label) AS prior FROM clean WHERE label IS NOT NULL GROUP BY batch_no),
sourced AS (
    SELECT clean.*, (((floor(time_1 / 60) % 1440) + 1440) % 1440)::INT AS minute_of_day,
           priors.batch_no AS source_batch, prior
    FROM clean ASOF LEFT JOIN priors ON clean.batch_no > priors.batch_no
)"""

_ENCODINGS_CTE = f"""
cells AS (
    SELECT * FROM sourced UNPIVOT INCLUDE NULLS (raw_value FOR feature IN ({", ".join(CATEGORIES)}))
),
encodings AS (
    SELECT batch_no, feature, raw_value, count(*) AS n_rows, avg(label) AS label_mean,
           any_value(priors.prior) AS prior_mean, {smoothed_encoding_sql("n_rows", "label_mean", "prior_mean")} AS encoded
    FROM cells JOIN priors USING (batch_no) WHERE label IS NOT NULL GROUP BY batch_no, feature, raw_value
),
encoded_cells AS (
    SELECT row_id, c.batch_no, c.feature, label, source_batch, e.n_rows IS NOT NULL AS seen,
           coalesce(e.encoded, c.prior) AS encoded
    FROM cells c LEFT JOIN encodings e
      ON e.batch_no = c.source_batch AND e.feature = c.feature AND e.raw_value IS NOT DISTINCT FROM c.raw_value
)"""


def counts(columns: Sequence[str]) -> list[str]:
    """Build a frequency encoding expression for each column."""
    return [f"{share(column)} AS count_{column}" for column in columns]


def recency_rank_exprs(columns: Sequence[str]) -> list[str]:
    """Build a recency rank expression for each column."""
    return [
        f"""CASE WHEN time_1 IS NOT NULL THEN
                rank() OVER (PARTITION BY batch_no, {column} ORDER BY time_1 DESC NULLS LAST)
                + (count(*) OVER (PARTITION BY batch_no, {column}, time_1) - 1) / 2 END AS ke_cnt_{column}"""
        for column in columns
    ]


def event_gap_exprs(columns: Sequence[str]) -> list[str]:
    """Build one expression per column for the seconds since the previous event with the same value."""

    def build_gap_expr(column: str) -> str:
        window = f"OVER (PARTITION BY batch_no, {column}, time_1 IS NULL ORDER BY time_1, row_id)"
        return f"""CASE WHEN time_1 > lag(time_1) {window} AND time_1 IS DISTINCT FROM lead(time_1) {window}
                         AND lag(time_1) {window} IS DISTINCT FROM lag(time_1, 2) {window}
                        THEN time_1 - lag(time_1) {window} END AS ke_time_{column}"""

    return [build_gap_expr(column) for column in columns]


def targets(columns: Sequence[str]) -> list[str]:
    """Build a target encoding expression for each column."""
    return [f"{_target_encoding_sql(column)} AS target_{column}" for column in columns]


def select_features(*expressions: str) -> str:
    """Build a query that selects ``row_id``, ``batch_no`` and the given expressions for each input row."""
    return f"WITH {CLEAN_ROWS_CTE}, {_SOURCE_BATCH_CTE} SELECT row_id, batch_no, {', '.join(expressions)} FROM sourced s"


def _pair_count_exprs(columns: Sequence[str]) -> list[str]:
    return [f"{share(a, b)} AS bicount_{a}_{b}" for a, b in combinations(columns, 2)]


def _time_count_exprs(columns: Sequence[str]) -> list[str]:
    return [
        f"CASE WHEN time_1 IS NOT NULL THEN {share(column, 'minute_of_day')} END AS bicount_{column}_time_1"
        for column in columns
    ]


def _target_encoding_sql(*key: str) -> str:
    join_condition = " AND ".join(
        f"c.{column} IS NOT DISTINCT FROM s.{column}" for column in key
    )
    return f"""coalesce((
        SELECT {smoothed_encoding_sql("n", "mean", "s.prior")}
        FROM (SELECT batch_no, {", ".join(key)}, count(label) AS n, avg(label) AS mean FROM clean GROUP BY ALL) c
        WHERE c.batch_no = s.source_batch AND {join_condition}), s.prior)"""


FREQUENCY_ENCODE = select_features(*counts(CATEGORIES))

PAIR_FREQUENCY_ENCODE = select_features(*_pair_count_exprs(_RANKED_CATEGORIES[:5]))

TIME_FREQUENCY_ENCODE = select_features(
    "minute_of_day", *_time_count_exprs(_RANKED_CATEGORIES[:4])
)

RECENCY_RANK = select_features(*recency_rank_exprs(_RANKED_CATEGORIES[:5]))

EVENT_GAP = select_features(*event_gap_exprs(_RANKED_CATEGORIES[:5]))

TARGET_ENCODE_FIT = f"WITH {CLEAN_ROWS_CTE}, {_SOURCE_BATCH_CTE}, {_ENCODINGS_CTE} SELECT * FROM encodings"

TARGET_ENCODE_APPLY = select_features("source_batch", *targets(_RANKED_CATEGORIES[:5]))

PAIR_TARGET_ENCODE = select_features(
    *[
        f"{_target_encoding_sql(a, b)} AS bi_target_{a}_{b}"
        for a, b in list(combinations(_RANKED_CATEGORIES[:5], 2))[:9]
    ]
)

BUILD_FEATURE_TABLE = select_features(
    "label",
    *counts(_RANKED_CATEGORIES),
    *_pair_count_exprs(_RANKED_CATEGORIES[:4]),
    *_time_count_exprs(_RANKED_CATEGORIES[:4]),
    *recency_rank_exprs(_RANKED_CATEGORIES[:5]),
    *event_gap_exprs(_RANKED_CATEGORIES[:5]),
    *targets(_RANKED_CATEGORIES[:5]),
)

TARGET_ENCODING_BACKTEST = f"""
WITH {CLEAN_ROWS_CTE}, {_SOURCE_BATCH_CTE}, {_ENCODINGS_CTE},
ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS place
    FROM encoded_cells WHERE label IS NOT NULL AND source_batch IS NOT NULL
    WINDOW w AS (PARTITION BY batch_no, feature ORDER BY round(encoded, 9))
)
SELECT batch_no, feature, count(*) AS n_rows, count(*) FILTER (NOT seen) AS n_unseen,
       (sum(place * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc
FROM ranked GROUP BY batch_no, feature
"""

STATE_ROUNDTRIP = f"""
WITH {CLEAN_ROWS_CTE}, {PROFILES_CTE}, {_SOURCE_BATCH_CTE}, {_ENCODINGS_CTE}
SELECT row_id, feature, seen, encoded FROM encoded_cells
WHERE batch_no = (SELECT max(batch_no) FROM clean) AND feature IN (
    SELECT feature FROM profiles WHERE reason IS NULL AND batch_no = (SELECT min(batch_no) FROM clean)
)
"""

SLIDING_BATCH_WINDOW = f"""
WITH {CLEAN_ROWS_CTE},
windows AS (
    SELECT later.batch_no AS score_batch, earlier.batch_no
    FROM (SELECT DISTINCT batch_no FROM clean) later
    JOIN (SELECT DISTINCT batch_no FROM clean WHERE label IS NOT NULL) earlier
      ON earlier.batch_no < later.batch_no
    QUALIFY row_number() OVER (PARTITION BY later.batch_no ORDER BY earlier.batch_no DESC) <= 2
)
SELECT score_batch, row_id, batch_no, label, count_cat_0
FROM (SELECT *, {share("cat_0")} AS count_cat_0 FROM clean) JOIN windows USING (batch_no)
WHERE label IS NOT NULL
"""

_CROSSES = ", ".join(
    f"""{a} + {b} AS bicount_{a}_{b}_add, {a} - {b} AS bicount_{a}_{b}_sub,
        {a} / nullif({b} + 1e-6, 0) AS bicount_{a}_{b}_div"""
    for a, b in combinations(NUMS[:5], 2)
)

NUMERIC_CROSSES = f"WITH {CLEAN_ROWS_CTE} SELECT row_id, {_CROSSES} FROM clean"

_DIFFERENCES = ", ".join(
    f"{a} - {b} AS cross_{a}_{b}" for a, b in combinations(TIMES, 2)
)

TIME_DIFFERENCES = f"WITH {CLEAN_ROWS_CTE} SELECT row_id, {_DIFFERENCES} FROM clean"

_MINUTES = ", ".join(
    f"(((floor({time} / 60) % 1440) + 1440) % 1440)::INT AS minute_{time}"
    for time in TIMES
)

MINUTE_OF_DAY = f"WITH {CLEAN_ROWS_CTE} SELECT row_id, {_MINUTES} FROM clean"

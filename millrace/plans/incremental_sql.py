"""DuckDB batch queries that reproduce the final state of each job in :mod:`millrace.plans.incremental`."""

from millrace.plans.evaluation_sql import OUTCOMES_CTE
from millrace.plans.features_sql import (
    TARGET_ENCODE_FIT,
    counts,
    event_gap_exprs,
    recency_rank_exprs,
    select_features,
    targets,
)

_COLUMNS = ["cat_0", "cat_1", "cat_2"]

ATTACH_LABELS = select_features(*counts(["cat_0"]), "label")

STREAM_FEATURES = select_features(
    *counts(_COLUMNS),
    *recency_rank_exprs(_COLUMNS),
    *event_gap_exprs(_COLUMNS),
    *targets(_COLUMNS),
)

STREAM_HISTORY_WINDOW = f"SELECT * FROM ({ATTACH_LABELS}) QUALIFY dense_rank() OVER (ORDER BY batch_no DESC) <= 6"

STREAM_TARGET_STATE = f"""
SELECT batch_no, feature, raw_value, n_rows, round(n_rows * label_mean)::BIGINT AS n_pos, encoded
FROM ({TARGET_ENCODE_FIT}) WHERE feature IN ('cat_0', 'cat_1', 'cat_2')
"""

STREAM_EVAL_METRICS = f"""
WITH {OUTCOMES_CTE}
SELECT run_id, epoch_no, split_name, count(*) AS n_examples, avg(loss) AS loss, avg(correct) AS accuracy
FROM outcomes GROUP BY ALL
"""

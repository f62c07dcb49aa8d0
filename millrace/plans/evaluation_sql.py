"""DuckDB reference queries for the jobs in :mod:`millrace.plans.evaluation`."""

_SPLIT_KEY = "run_id, epoch_no, split_name"

# Deduplicated predictions that have logits and a label, with their predicted class, loss and score.
OUTCOMES_CTE = """
usable AS (
    SELECT DISTINCT *, list_max(logits) AS peak, len(logits) AS n_logits
    FROM eval_logits WHERE logits IS NOT NULL AND label IS NOT NULL
),
outcomes AS (
    SELECT *, list_position(logits, peak) - 1 AS predicted,
           CASE WHEN n_logits > 1 THEN (predicted = label)::INT END AS correct,
           CASE WHEN n_logits = 1 THEN pow(logits[1] - label, 2)
                ELSE peak - logits[label::INT + 1] + ln(list_sum([exp(x - peak) FOR x IN logits])) END AS loss,
           round(logits[2] - logits[1], 9) AS score
    FROM usable
)"""


def _correlation_sql(a: str, b: str) -> str:
    return f"CASE WHEN count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1 THEN corr({a}, {b}) END"


# The Matthews correlation equals the Pearson correlation of two binary columns.
_MCC = _correlation_sql("predicted", "label")
_F1 = "coalesce(2 * sum(predicted * label) / nullif(sum(predicted + label), 0), 0)"

ACCURACY = f"""
WITH {OUTCOMES_CTE}
SELECT {_SPLIT_KEY}, count(*) AS n_examples, sum(correct)::BIGINT AS n_correct, avg(correct) AS accuracy
FROM outcomes WHERE n_logits >= 2 GROUP BY {_SPLIT_KEY}
"""

ACCURACY_F1 = f"""
WITH {OUTCOMES_CTE}
SELECT {_SPLIT_KEY}, count(*) AS n_examples, avg(correct) AS accuracy, {_F1} AS f1, (accuracy + f1) / 2 AS acc_and_f1
FROM outcomes WHERE n_logits = 2 GROUP BY {_SPLIT_KEY}
"""

MATTHEWS_CORRELATION = f"""
WITH {OUTCOMES_CTE}
SELECT {_SPLIT_KEY},
       count(*) FILTER (predicted = 1 AND label = 1) AS tp, count(*) FILTER (predicted = 0 AND label = 0) AS tn,
       count(*) FILTER (predicted = 1 AND label = 0) AS fp, count(*) FILTER (predicted = 0 AND label = 1) AS fn,
       coalesce({_MCC}, 0) AS mcc
FROM outcomes WHERE n_logits = 2 GROUP BY {_SPLIT_KEY}
"""

PREDICTION_LOSS = f"""
WITH {OUTCOMES_CTE}
SELECT {_SPLIT_KEY}, CASE WHEN n_logits = 1 THEN 'mse' ELSE 'cross_entropy' END AS loss_kind,
       count(*) AS n_examples, avg(loss) AS loss
FROM outcomes GROUP BY ALL
"""

BATCHED_EVALUATION = f"""
WITH {OUTCOMES_CTE},
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY {_SPLIT_KEY} ORDER BY example_no) - 1) // 8 AS step_no
    FROM outcomes WHERE n_logits >= 2
),
batches AS (
    SELECT {_SPLIT_KEY}, n_logits, count(*) AS n, sum(correct) AS n_correct, avg(loss) AS loss, {_MCC} AS mcc
    FROM numbered GROUP BY {_SPLIT_KEY}, n_logits, step_no
)
SELECT {_SPLIT_KEY}, count(*) AS n_batches, avg(loss) AS eval_loss, sum(n_correct) / sum(n) AS accuracy,
       CASE WHEN n_logits = 2 THEN count(*) - count(mcc) END AS n_undefined,
       CASE WHEN n_undefined = 0 THEN avg(mcc) END AS mean_mcc
FROM batches GROUP BY {_SPLIT_KEY}, n_logits
"""

PEARSON_SPEARMAN = f"""
WITH {OUTCOMES_CTE},
ranked AS (
    SELECT {_SPLIT_KEY}, logits[1] AS value, label,
           rank() OVER by_value + count(*) OVER by_value AS value_rank,
           rank() OVER by_label + count(*) OVER by_label AS label_rank
    FROM outcomes WHERE n_logits = 1
    WINDOW by_value AS (PARTITION BY {_SPLIT_KEY} ORDER BY logits[1]), by_label AS (PARTITION BY {_SPLIT_KEY} ORDER BY label)
)
SELECT {_SPLIT_KEY}, count(*) AS n_examples, {_correlation_sql("value", "label")} AS pearson,
       {_correlation_sql("value_rank", "label_rank")} AS spearman, (pearson + spearman) / 2 AS mean_corr
FROM ranked GROUP BY {_SPLIT_KEY}
"""

ROC_AUC = f"""
WITH {OUTCOMES_CTE},
ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS place
    FROM outcomes WHERE n_logits = 2 WINDOW w AS (PARTITION BY {_SPLIT_KEY} ORDER BY score)
)
SELECT {_SPLIT_KEY}, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg,
       (sum(place * label) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
FROM ranked GROUP BY {_SPLIT_KEY}
"""

ROC_POINTS = f"""
WITH {OUTCOMES_CTE}
SELECT DISTINCT {_SPLIT_KEY}, dense_rank() OVER w AS point_no, score AS threshold,
       (sum(label) OVER w)::BIGINT AS tp, (sum(1 - label) OVER w)::BIGINT AS fp,
       tp / nullif(sum(label) OVER (PARTITION BY {_SPLIT_KEY}), 0) AS tpr,
       fp / nullif(sum(1 - label) OVER (PARTITION BY {_SPLIT_KEY}), 0) AS fpr
FROM outcomes WHERE n_logits = 2 WINDOW w AS (PARTITION BY {_SPLIT_KEY} ORDER BY score DESC)
"""

TASK_METRICS = f"""
WITH {OUTCOMES_CTE},
wide AS (
    SELECT {_SPLIT_KEY}, task, acc, f1, (acc + f1) / 2 AS acc_and_f1, mcc,
           pearson, spearman AS spearmanr, mean_corr AS corr
    FROM (
        SELECT {_SPLIT_KEY}, task, avg(correct) AS acc, {_F1} AS f1, coalesce({_MCC}, 0) AS mcc
        FROM outcomes GROUP BY {_SPLIT_KEY}, task
    ) LEFT JOIN ({PEARSON_SPEARMAN}) USING ({_SPLIT_KEY})
)
SELECT * FROM wide
UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (acc, f1, acc_and_f1, mcc, pearson, spearmanr, corr))
WHERE (task = 'cola' AND metric = 'mcc')
   OR (task IN ('mrpc', 'qqp') AND metric IN ('acc', 'f1', 'acc_and_f1'))
   OR (task = 'sts-b' AND metric IN ('pearson', 'spearmanr', 'corr'))
   OR (task IN ('sst-2', 'mnli', 'mnli-mm', 'qnli', 'rte', 'wnli') AND metric = 'acc')
"""

RUNNING_BEST = f"""
WITH {OUTCOMES_CTE},
scores AS (
    SELECT run_id, epoch_no, CASE WHEN task = 'cola' THEN coalesce({_MCC}, 0) ELSE avg(correct) END AS score
    FROM outcomes WHERE split_name = 'dev' AND n_logits >= 2 GROUP BY run_id, epoch_no, task
)
SELECT *, greatest(0, max(score) OVER (PARTITION BY run_id ORDER BY epoch_no)) AS best_score,
       epoch_no = max(epoch_no) OVER (PARTITION BY run_id) AS is_final
FROM scores
"""

METRICS_LOG = f"""
WITH {OUTCOMES_CTE},
standing AS (
    SELECT * FROM train_steps WHERE isfinite(loss)
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch_no, step_no ORDER BY logged_at DESC, loss DESC) = 1
),
trained AS (SELECT run_id, epoch_no, count(*) AS n, avg(loss) AS train_loss FROM standing GROUP BY ALL),
evaluated AS (
    SELECT run_id, epoch_no,
           avg(loss) FILTER (split_name = 'dev') AS dev_loss,
           avg(correct) FILTER (split_name = 'dev') AS dev_accuracy,
           avg(loss) FILTER (split_name = 'test') AS test_loss,
           avg(correct) FILTER (split_name = 'test') AS test_accuracy
    FROM outcomes GROUP BY ALL
)
SELECT run_id, epoch_no, coalesce(n, 0) AS n_steps, train_loss, dev_loss, dev_accuracy, test_loss, test_accuracy
FROM (SELECT run_id, epoch_no FROM train_steps UNION SELECT run_id, epoch_no FROM eval_logits)
LEFT JOIN trained USING (run_id, epoch_no) LEFT JOIN evaluated USING (run_id, epoch_no)
"""

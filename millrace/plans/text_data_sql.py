"""DuckDB SQL equivalents of the parsing jobs in :mod:`millrace.plans.text_data`."""

# Join each line to its task layout and derive its rejection reason. Field indexes are 1-based; -1 is the last field.
_VALIDATED_LINES_CTE = r"""
layouts(task, files, id_at, a_at, b_at, label_at, labels) AS (VALUES
    ('mrpc', ['dev.tsv', 'test.tsv'], NULL, 4, 5, 1, ['0', '1']),
    ('mnli', ['dev_matched.tsv', 'test_matched.tsv'], 1, 9, 10, -1, ['contradiction', 'entailment', 'neutral']),
    ('mnli-mm', ['dev_mismatched.tsv'], 1, 9, 10, -1, ['contradiction', 'entailment', 'neutral']),
    ('cola', ['dev.tsv'], NULL, 4, NULL, 2, ['0', '1']),
    ('sst-2', ['dev.tsv'], NULL, 1, NULL, 2, ['0', '1']),
    ('sts-b', ['dev.tsv'], 1, 8, 9, -1, NULL),
    ('qqp', ['dev.tsv'], 1, 4, 5, 6, ['0', '1']),
    ('qnli', ['dev.tsv'], 1, 2, 3, -1, ['entailment', 'not_entailment']),
    ('rte', ['dev.tsv'], 1, 2, 3, -1, ['entailment', 'not_entailment']),
    ('wnli', ['dev.tsv'], 1, 2, 3, -1, ['0', '1'])
),
cut AS (
    SELECT * REPLACE (lower(task) AS task),
           CASE WHEN raw_line = '' THEN [] ELSE string_split(raw_line, chr(9)) END AS fields
    FROM task_lines
),
judged AS (
    SELECT *, fields[label_at] AS label, regexp_extract(file_name, '^(train|dev|test)') AS split_name,
           CASE WHEN files IS NULL THEN 'unknown_task'
                WHEN file_name <> 'train.tsv' AND NOT list_contains(files, file_name) THEN 'unused_file'
                WHEN line_no = 0 AND task <> 'cola' THEN 'header'
                WHEN len(fields) < greatest(id_at, a_at, b_at, label_at) THEN 'short_line'
                WHEN NOT coalesce(list_contains(labels, label), regexp_full_match(label, '-?[0-9]+(\.[0-9]+)?'))
                THEN 'bad_label' END AS reason
    FROM cut LEFT JOIN layouts USING (task)
)"""

READ_TASK_EXAMPLES = f"""
WITH {_VALIDATED_LINES_CTE}
SELECT line_id, task, split_name,
       split_name || CASE WHEN split_name <> 'train' AND task IN ('mnli', 'mnli-mm', 'qnli') THEN '_matched-'
                          ELSE '-' END || coalesce(fields[id_at], line_no::VARCHAR) AS guid,
       fields[a_at] AS text_a, fields[b_at] AS text_b, label
FROM judged WHERE reason IS NULL
"""

ENCODE_LABELS = f"""
WITH {_VALIDATED_LINES_CTE}
SELECT line_id, task, label, (list_position(labels, label) - 1)::INT AS label_id,
       CASE WHEN labels IS NULL THEN label::DOUBLE END AS label_value
FROM judged WHERE reason IS NULL
"""

FILTER_MALFORMED = f"""
WITH {_VALIDATED_LINES_CTE}
SELECT line_id, task, reason, len(fields)::INT AS n_fields,
       reason <> 'unused_file' AND (task, reason) <> ('qqp', 'short_line') AS fatal
FROM judged WHERE reason <> 'header'
"""

ASSIGN_MINIBATCHES = f"""
WITH {_VALIDATED_LINES_CTE},
numbered AS (
    SELECT line_id, task, split_name,
           row_number() OVER (PARTITION BY task, split_name ORDER BY line_id) - 1 AS seq_no, seq_no // 8 AS step_no
    FROM judged WHERE reason IS NULL AND split_name <> 'train'
)
SELECT *, (count(*) OVER (PARTITION BY task, split_name, step_no))::INT AS batch_size FROM numbered
"""

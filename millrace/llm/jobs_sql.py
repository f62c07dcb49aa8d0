"""Naive DuckDB reference queries for some of the corpus jobs. Suitable for small tables only."""

from millrace.llm.corpus import WORD
from millrace.llm.words import STOP_WORDS

_WORDS = f"regexp_extract_all(text, '{WORD}')"
_STOP_FORMS = ", ".join(
    f"'{form}'" for word in sorted(STOP_WORDS) for form in (word, word.capitalize())
)

QUALITY_RULE_VERDICTS = rf"""
WITH parts AS (
    SELECT doc_id, text, {_WORDS} AS words,
           list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '{WORD}')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
),
windows AS (
    SELECT doc_id, place, [word, lead(word, 1) OVER in_text, lead(word, 2) OVER in_text] AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) AS steps(step)
    GROUP BY doc_id
),
counts AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           len(regexp_extract_all(text, '\p{{Lu}}{{2,}}')) AS n_capital_runs,
           len(list_filter(words, lambda word: list_contains([{_STOP_FORMS}], word))) AS n_stop_words,
           len(lines) AS n_lines, coalesce(length(array_to_string(lines, '')), 0) AS line_chars,
           line_chars - coalesce(length(array_to_string(list_distinct(lines), '')), 0) AS dup_line_chars
    FROM parts LEFT JOIN repeats USING (doc_id)
),
judged AS (
    SELECT *, list_filter([
        if(n_words < 50, 'too_short', NULL),
        if(word_chars < 3 * n_words OR word_chars > 10 * n_words, 'word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols', NULL),
        if(10 * n_capital_runs > 3 * n_words, 'capitals', NULL),
        if(20 * n_stop_words < n_words, 'stop_words', NULL),
        if(2 * n_dup_lines > n_lines, 'duplicate_lines', NULL),
        if(10 * dup_line_chars > 3 * line_chars, 'duplicate_line_text', NULL),
        if(n_words < 3 * n_lines, 'short_lines', NULL),
        if(2 * n_repeat_words > n_words, 'repetition', NULL)
    ], lambda rule: rule IS NOT NULL) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed, len(failed_rules) = 0 AS kept,
       n_capital_runs, n_stop_words, n_lines, line_chars, dup_line_chars, failed_rules
FROM judged
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
),
split AS (SELECT doc_id, {_WORDS} AS words FROM lowered),
shingles AS (
    SELECT DISTINCT doc_id, unnest(if(len(words) = 1, [words], list_transform(
        list_zip(words, words[2:], true), lambda pair: [pair[1], pair[2]]
    ))) AS shingle
    FROM split
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
overlaps_of AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n_common
    FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM overlaps_of JOIN sizes AS of_a ON of_a.doc_id = a JOIN sizes AS of_b ON of_b.doc_id = b
    WHERE 5 * n_common >= 4 * (of_a.n_shingles + of_b.n_shingles - n_common)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

PERIODIC_RUNS = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)),
places AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
),
returning_words AS (
    SELECT doc_id, own.place, later.place - own.place AS period
    FROM places AS own JOIN places AS later USING (doc_id, word)
    WHERE later.place > own.place AND 4 * (later.place - own.place) <= own.n_words
),
stretches AS (
    SELECT doc_id, period, min(place) AS start, count(*) + period AS length
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id, period ORDER BY place) AS gaps FROM returning_words)
    GROUP BY doc_id, period, gaps
),
runs AS (
    SELECT doc_id, start, length, min(period) AS period FROM stretches
    WHERE length >= greatest(6, 4 * period) GROUP BY doc_id, start, length
),
listed AS (
    SELECT doc_id, list(struct_pack(start, length, period) ORDER BY start, period) AS runs FROM runs GROUP BY doc_id
),
dropped AS (SELECT doc_id, unnest(range(start + period, start + length)) AS place FROM runs),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS collapsed
    FROM places ANTI JOIN dropped USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_dropped,
       coalesce(runs, []) AS runs, coalesce(collapsed, '') AS collapsed
FROM texts LEFT JOIN listed USING (doc_id) LEFT JOIN kept USING (doc_id)
"""

# Assign each subvector to its nearest centroid in iteration {n}.
_ASSIGN_CENTROIDS_CTE = """
nearest_{n} AS (
    SELECT vec_id, part, entry, sum((value - centre) * (value - centre)) AS distance
    FROM components JOIN entries_{n} USING (part, place) GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
)"""

# Compute the centroids for iteration {n}. Integer division truncates towards zero, so subtract one when the remainder
# is negative to get the floor.
_UPDATE_CENTROIDS_CTE = """
entries_{n} AS (
    SELECT part, entry, place, coalesce(mean, centre) AS centre
    FROM entries_{before} LEFT JOIN (
        SELECT entry, place, (sum(value) // count(*) - (sum(value) % count(*) < 0)::INT)::BIGINT AS mean
        FROM components JOIN nearest_{before} USING (vec_id, part) GROUP BY entry, place
    ) USING (entry, place)
)"""

VECTOR_CODES = f"""
WITH usable AS (
    SELECT vec_id, label, embedding, row_number() OVER (ORDER BY vec_id) - 1 AS number FROM embeddings
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
components AS (
    SELECT vec_id, number, place // (len(embedding) // 16) AS part, place,
           floor(256 * embedding[place + 1]::DOUBLE)::BIGINT AS value
    FROM (SELECT *, unnest(range(len(embedding))) AS place FROM usable)
),
entries_0 AS (SELECT part, number AS entry, place, value AS centre FROM components WHERE number < 64),
{_ASSIGN_CENTROIDS_CTE.format(n=0)}, {_UPDATE_CENTROIDS_CTE.format(n=1, before=0)},
{_ASSIGN_CENTROIDS_CTE.format(n=1)}, {_UPDATE_CENTROIDS_CTE.format(n=2, before=1)},
{_ASSIGN_CENTROIDS_CTE.format(n=2)},
codes AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM nearest_2 GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(centre::VARCHAR, ',' ORDER BY part, entry, place)) FROM entries_2) AS codebooks_sha256
FROM codes JOIN usable USING (vec_id)
"""

"""Reference SQL for the corpus jobs with exact results. The queries are brute force, so they only suit small tables."""

from string import ascii_lowercase, ascii_uppercase

from tillworks.llm.common.documents import WORD_PATTERN

_WORDS = f"regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}')"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, len(list) AS n_words, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, {_WORDS} AS list FROM documents)
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id, size
"""

TEXTS_WITHOUT_REPEATED_LINES = f"""
WITH lines AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, place) AS line FROM (
        SELECT doc_id, unnest(list) AS text, generate_subscripts(list, 1) AS place
        FROM (SELECT doc_id, string_split(text, chr(10)) AS list FROM documents)
    )
), words AS (
    SELECT line, len(list) AS size, unnest(list) AS word FROM (SELECT line, list_distinct({_WORDS}) AS list FROM lines)
), repeats AS (
    SELECT DISTINCT a.line AS repeated FROM words a JOIN words b ON a.word = b.word AND b.line < a.line
    WHERE 100 * least(a.size, b.size) >= 80 * greatest(a.size, b.size)
    GROUP BY a.line, b.line, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
)
SELECT doc_id, count(line) AS n_lines, count(repeated) AS n_removed_lines,
       CASE WHEN count(line) > 0
           THEN coalesce(string_agg(lines.text, chr(10) ORDER BY line) FILTER (repeated IS NULL), '')
       END AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN repeats ON repeated = line
GROUP BY doc_id
"""

REPEATED_PASSAGE_TOTALS = f"""
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents), bytes AS (
    SELECT doc_id, place, hex(data[place:place]) AS byte,
           CASE WHEN place + 399 <= octet_length(data) THEN md5_number(data[place:place + 399]) END AS passage
    FROM (SELECT *, unnest(range(1, octet_length(data) + 1)) AS place FROM texts)
), counted AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) AS occurrences FROM bytes
), marked AS (
    SELECT *, max(occurrences) OVER (in_order ROWS 399 PRECEDING) > 1 AS removed,
           max(occurrences) OVER (in_order ROWS BETWEEN 400 PRECEDING AND 1 PRECEDING) > 1 AS follows_removed
    FROM counted WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), words AS (
    SELECT doc_id, word, sum(strlen(gap) + strlen(word)) OVER (PARTITION BY doc_id ORDER BY place) AS word_end FROM (
        SELECT doc_id, unnest(gaps) AS gap, unnest(list) AS word, generate_subscripts(list, 1) AS place
        FROM (SELECT doc_id, {_WORDS} AS list, string_split_regex(text, '{WORD_PATTERN}') AS gaps FROM documents)
    ) WHERE word IS NOT NULL
), runs AS (
    SELECT doc_id, word_end - strlen(word) AS run_start, max(word_end) OVER ahead AS run_end,
           md5_number(string_agg(word, ' ') OVER ahead) AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY word_end ROWS BETWEEN CURRENT ROW AND 50 FOLLOWING)
    QUALIFY count(*) OVER ahead = 51
), repeated_runs AS (
    SELECT *, lag(run_end, 1, -1) OVER (PARTITION BY doc_id ORDER BY run_start) AS reached
    FROM (SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY passage) > 1)
), word_repeats AS (
    SELECT doc_id, sum(run_end - greatest(run_start, reached))::BIGINT AS run_bytes,
           count(*) FILTER (run_start > reached) AS run_spans
    FROM repeated_runs GROUP BY doc_id
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256,
       coalesce(any_value(run_bytes), 0) AS n_word_repeat_bytes,
       coalesce(any_value(run_spans), 0) AS n_word_repeat_spans
FROM documents LEFT JOIN marked USING (doc_id) LEFT JOIN word_repeats USING (doc_id)
GROUP BY doc_id
"""

NEAREST_EMBEDDINGS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           sqrt(list_sum([(x[1] - x[2]) * (x[1] - x[2]) FOR x IN list_zip(q.vector, c.vector)])) AS score
    FROM usable q JOIN usable c ON len(q.vector) = len(c.vector) AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""

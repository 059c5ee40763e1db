"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

EXACT_TOP_K = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""

COMMON_LINES_DROPPED = """
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), marked AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS common
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (common) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT common), ''))
           AS kept_sha256
FROM marked
GROUP BY doc_id
"""

MINHASH_CLASSES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(words[2:]) AS next_word
          FROM split)
    WHERE next_word IS NOT NULL OR n = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY one, other)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS reaches FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON reaches = one
)
SELECT doc_id, n_shingles, min(reaches) AS component_id, doc_id = min(reaches) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

_NEAREST_ENTRIES = """
nearest_{now} AS MATERIALIZED (
    SELECT vec_id, part, entry, sum((x - centre) * (x - centre)) AS distance
    FROM components JOIN codebooks_{now} USING (part, place)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
),"""

_MOVED_ENTRIES = """
codebooks_{next} AS MATERIALIZED (
    SELECT part, entry, place, coalesce(mean, centre) AS centre
    FROM codebooks_{now} LEFT JOIN (
        SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS mean
        FROM components JOIN nearest_{now} USING (vec_id, part) GROUP BY part, entry, place
    ) USING (part, entry, place)
),"""

COMPRESSED_VECTORS = f"""
WITH vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(4096 * x::DOUBLE)::BIGINT) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), components AS MATERIALIZED (
    SELECT vec_id, (place - 1) // width AS part, place, x
    FROM (SELECT vec_id, len(v) // 8 AS width, generate_subscripts(v, 1) AS place, unnest(v) AS x
          FROM vectors)
), codebooks_0 AS MATERIALIZED (
    SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, x AS centre
    FROM components QUALIFY entry < 16
),
{"".join((_NEAREST_ENTRIES + _MOVED_ENTRIES).format(now=n, next=n + 1) for n in range(6))}
{_NEAREST_ENTRIES.format(now=6)}
codes AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
           sum(distance)::BIGINT AS error
    FROM nearest_6 GROUP BY vec_id
)
SELECT vec_id, code, error, sum(error) OVER (PARTITION BY label)::BIGINT AS label_error,
       (SELECT sha256(string_agg(centre::VARCHAR, ',' ORDER BY part, entry, place))
        FROM codebooks_6) AS codebooks_sha256
FROM codes JOIN vectors USING (vec_id)
"""

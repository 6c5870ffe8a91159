"""DuckDB reference queries for independently validating the exact corpus jobs at their default settings."""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""

REPETITION_RATES_SQL = """
WITH sources AS (SELECT source, sum(strlen(coalesce(text, '')) + 1) AS bytes FROM documents GROUP BY source)
SELECT source, sqrt(bytes) / sum(sqrt(bytes)) OVER () AS target_weight,
       target_weight * sum(bytes) OVER () / bytes AS rate
FROM sources
"""

# Connected components: builds `classes (id, class_id, n_links)` from `ids (id)` and symmetric `links (id, other)`.
_CLUSTERS_SQL = """
reach (id, other) AS (
    SELECT id, id FROM ids
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
),
classes AS (
    SELECT id, min(other) AS class_id, (SELECT count(*) FROM links WHERE links.id = reach.id) AS n_links
    FROM reach GROUP BY id
)"""

EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE ids AS (SELECT vec_id AS id FROM embeddings),
usable AS (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.id <> b.id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
),{_CLUSTERS_SQL}
SELECT id AS vec_id, n_links, class_id AS component_id, id = class_id AS kept FROM classes
"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE ids AS (
    SELECT doc_id AS id, regexp_extract_all(lower(coalesce(text, '')), '[^\s\pZ]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT id, coalesce(array_to_string(words[first:first + 4], ' '), '') AS shingle
    FROM ids, unnest(generate_series(1, greatest(1, len(words) - 4))) AS starts (first)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
links AS (
    SELECT a.id, b.id AS other FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.id <> b.id
    GROUP BY a.id, b.id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),{_CLUSTERS_SQL}
SELECT id AS doc_id, class_id, n_links, id = class_id AS kept FROM classes
"""

FLUENCY_SCORES_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS w0, generate_subscripts(words, 1) AS place FROM texts),
grams AS (
    SELECT *, lag(w0) OVER along AS w1, lag(w0, 2) OVER along AS w2
    FROM words WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
elsewhere AS (
    SELECT doc_id, place,
           count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
           count(*) OVER (PARTITION BY w0) - count(*) OVER (PARTITION BY w0, doc_id) AS c1,
           count(w1) OVER (PARTITION BY w1, w0) - count(w1) OVER (PARTITION BY w1, w0, doc_id) AS c2,
           count(w2) OVER (PARTITION BY w2, w1, w0) - count(w2) OVER (PARTITION BY w2, w1, w0, doc_id) AS c3
    FROM grams
),
scores AS (
    SELECT doc_id, c1, CASE
        WHEN c3 > 0 THEN c3 / lag(c2) OVER along
        WHEN c2 > 0 THEN pow(0.4, least(place, 3) - 2) * c2 / lag(c1) OVER along
        WHEN c1 > 0 THEN pow(0.4, least(place, 3) - 1) * c1 / c0
        ELSE pow(0.4, least(place, 3)) / greatest(c0, 1)
    END AS score
    FROM elsewhere WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (c1 = 0) AS n_unknown, coalesce(sum(ln(score)), 0) AS log_score,
       exp(-avg(ln(score))) AS perplexity
FROM documents LEFT JOIN scores USING (doc_id) GROUP BY doc_id
"""

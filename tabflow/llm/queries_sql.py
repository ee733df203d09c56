"""Brute-force DuckDB SQL reference implementations of the corpus queries that have exact results."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_VECTORS_CTE = """
vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0)"""
# Requires a links (one, other) CTE that contains each edge in both directions.
_COMPONENTS_CTE = """
reached AS (SELECT one, other FROM links UNION SELECT r.one, l.other FROM reached r JOIN links l ON r.other = l.one),
components AS (SELECT one, min(other) AS smallest FROM reached GROUP BY one)"""

EMBEDDING_GROUPS_SQL = f"""
WITH RECURSIVE {_VECTORS_CTE},
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM vectors a JOIN vectors b USING (label)
    WHERE a.vec_id <> b.vec_id AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.98 END),
{_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.one = vec_id) AS n_links,
    coalesce(smallest, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON one = vec_id"""

WORDS_AFTER_SUBSTRING_DEDUP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 13 AS is_whole
    FROM places WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (SELECT *, is_whole AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

JACCARD_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS_SQL.format(_LOWER_SQL.format("text"))} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM places WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR place = 1),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
{_COMPONENTS_CTE}
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = documents.doc_id) AS n_shingles,
    coalesce(smallest, doc_id) AS component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN components ON one = doc_id"""

EXACT_NEIGHBOURS_SQL = f"""
WITH {_VECTORS_CTE},
pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.v, c.v) AS score
    FROM vectors q JOIN vectors c ON len(q.v) = len(c.v) AND q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank, vec_id, score
FROM pairs QUALIFY rank <= 10"""

# Each page's host, path and longest matching rule. Reputation-based verdicts are left null.
URL_RULE_MATCHES_SQL = f"""
WITH rules (verdict, domain, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')),
addresses AS (
    SELECT page_id, {_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, max_by(domain || prefix, len(domain || prefix)) AS rule,
    max_by(verdict, len(domain || prefix)) AS verdict
FROM addresses LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix) GROUP BY ALL"""

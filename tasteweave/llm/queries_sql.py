"""DuckDB reference implementations of the corpus queries, to the extent that SQL can express them."""

import string

_UPPER_TO_LOWER = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"

DEDUPLICATED_LINES = rf"""
WITH docs AS (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM docs),
keyed AS MATERIALIZED (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_UPPER_TO_LOWER}) AS key
    FROM lines),
frequent AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
judged AS (
    SELECT *, keeper IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS dropped
    FROM keyed LEFT JOIN frequent USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""

ARCHIVED_PAGES = """
WITH ranked AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
        row_number() OVER same AS place, first_value(page_id) OVER same AS original
    FROM pages WINDOW same AS (PARTITION BY coalesce(html, '') ORDER BY page_id NULLS LAST))
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(digest, 1 + n // 8 * 10, 10))::BIGINT >> (35 - n % 8 * 5)) & 31)]
        FOR n IN range(32)], '') AS payload_digest,
    if(place = 1, 'response', 'revisit') AS record_type, if(place = 1, NULL, original) AS refers_to, true AS intact
FROM ranked
"""

URL_RULE_VERDICTS = f"""
WITH rules (verdict, domain, prefix) AS (VALUES
    ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
    ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
located AS (
    SELECT row_number() OVER () AS row_no, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_UPPER_TO_LOWER}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1
"""


def _assignment_cte(number: int) -> str:
    return f"""
assigned_{number} AS MATERIALIZED (
    SELECT vec_id, x, cluster, c, list_sum([(x[i] - c[i]) * (x[i] - c[i]) FOR i IN range(1, 65)]) AS distance
    FROM kept, centroids_{number} QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance, cluster) = 1)"""


def _iteration_ctes(number: int) -> str:
    return f"""{_assignment_cte(number)},
means_{number} AS (
    SELECT cluster, i, floor(sum(x[i]) / count(*))::BIGINT AS mean
    FROM assigned_{number}, range(1, 65) r(i) GROUP BY ALL),
centroids_{number + 1} AS MATERIALIZED (
    SELECT cluster, coalesce(moved, c) AS c FROM centroids_{number}
    LEFT JOIN (SELECT cluster, list(mean ORDER BY i) AS moved FROM means_{number} GROUP BY ALL) USING (cluster)),"""


EMBEDDING_CLUSTERS = f"""
WITH kept AS MATERIALIZED (
    SELECT vec_id, row_number() OVER () AS row_no, [floor(64 * v::DOUBLE)::BIGINT FOR v IN embedding] AS x
    FROM embeddings WHERE len(embedding) = 64 AND len([v FOR v IN embedding IF isfinite(v)]) = 64),
centroids_0 AS MATERIALIZED (
    SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id) NULLS LAST, x) - 1)::INT AS cluster, x AS c
    FROM kept QUALIFY cluster < 16),{"".join(map(_iteration_ctes, range(3)))}{_assignment_cte(3)}
SELECT vec_id, cluster, distance::BIGINT AS distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia, (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(c, ',')) AS centroid_sha256
FROM assigned_3
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')),
        '[^\x20\x09]+') AS piece
    FROM documents),
counts AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f FROM (
        SELECT lang, unnest([array_to_string(piece[i:i + k - 1], ' ') FOR i IN range(1, len(piece) - k + 2)]) AS phrase
        FROM pieces, range(1, 6) lengths(k))
    GROUP BY lang, phrase),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
candidates AS MATERIALIZED (FROM counts WHERE len(words) > 1 AND f >= 100),
cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidates c WHERE NOT EXISTS (
        FROM candidates longer WHERE longer.lang = c.lang AND longer.f >= c.f AND longer.phrase <> c.phrase
            AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' '))),
weakest AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, tail.f AS r, n,
        (1000 * c.f::HUGEINT * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts c JOIN totals USING (lang)
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest QUALIFY rank <= 2000
"""

"""DuckDB reference query for the source divergence audit over the documents table."""

SOURCE_DIVERGENCE = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents),
found AS MATERIALIZED (
    SELECT doc, lang, source, unnest(regexp_extract_all(lowered, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (count(*) + 5) // sum(count(*) + 5) OVER (PARTITION BY lang) AS q
    FROM found GROUP BY lang, term HAVING count(DISTINCT doc) >= 30),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, q, coalesce(n, 0) AS occurrences
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM found GROUP BY ALL) USING (lang, source, term)),
shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000::HUGEINT * (occurrences + 5) // sum(occurrences + 5) OVER (PARTITION BY lang, source) AS p
    FROM counts),
differences AS (
    SELECT lang, a.source, b.source AS item, abs(a.p - b.p) AS f FROM shares a JOIN shares b USING (lang, term)
    UNION ALL SELECT lang, a.source, b.source, 0 FROM sources a JOIN sources b USING (lang)),
parts AS (
    SELECT lang, source, 'pair' AS part, item, sum(f) AS f FROM differences WHERE source != item GROUP BY ALL
    UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE occurrences > 0 AND p > q)
SELECT lang, source, part, item, f::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY f DESC, item)::INTEGER AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50"""

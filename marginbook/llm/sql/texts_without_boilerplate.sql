WITH pages AS MATERIALIZED (
    SELECT row_number() OVER () AS page, doc_id, source, text,
           count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents),
lines AS (
    SELECT page, source, site_pages, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS line_no
    FROM pages),
judged AS (
    SELECT *, bare <> '' AND n_pages >= 3 AND n_pages / site_pages > 0.01 AS deleted
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare,
                 count(DISTINCT page) OVER (PARTITION BY source, bare) AS n_pages
          FROM lines)),
rebuilt AS (
    SELECT page, count(*) FILTER (deleted) AS n_deleted,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT deleted), '') AS kept
    FROM judged GROUP BY page)
SELECT doc_id, source, kept AS text, coalesce(n_deleted, 0) AS n_deleted_lines,
       length(kept) AS n_chars
FROM pages LEFT JOIN rebuilt USING (page)

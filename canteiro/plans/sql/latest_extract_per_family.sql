-- Newest stock extract per family (file name without its date), with its row count.
WITH f AS (
  SELECT source_file, count(*) AS n_linhas,
    regexp_replace(source_file, '\d{8}', '', 'g') AS familia,
    regexp_extract(source_file, '(\d{8})', 1) AS d
  FROM stock_lines GROUP BY source_file)
SELECT familia, source_file, n_linhas FROM (
  SELECT *, row_number() OVER (PARTITION BY familia ORDER BY d DESC, source_file DESC) AS rn FROM f) t
WHERE rn = 1

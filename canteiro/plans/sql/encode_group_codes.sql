-- Group code 'a.b' as a*1000+b (b missing is 0) and its first digit.
WITH t AS (
  SELECT source_file, row_no, trim(cod_grupo_de_insumo) AS c FROM purchase_lines),
e AS (
  SELECT source_file, row_no,
    CASE WHEN regexp_full_match(c, '\d+(\.\d+)?')
         THEN CAST(split_part(c, '.', 1) AS BIGINT) * 1000
              + coalesce(TRY_CAST(nullif(split_part(c, '.', 2), '') AS BIGINT), 0) END AS cod_grupo
  FROM t)
SELECT source_file, row_no, cod_grupo, CAST(substr(CAST(cod_grupo AS VARCHAR), 1, 1) AS INTEGER) AS familia FROM e

-- Sites listed in each contract's obras (split at ', ', 0-based position), each split at
-- its first ' - ' into a whole-number code and a name; no separator leaves the code null.
WITH s AS (
  SELECT source_file, row_no,
    generate_subscripts(string_split(obras, ', '), 1) - 1 AS posicao,
    unnest(string_split(obras, ', ')) AS txt
  FROM contract_lines
  WHERE obras IS NOT NULL)
SELECT source_file, row_no, CAST(posicao AS INTEGER) AS posicao,
  CASE WHEN instr(txt, ' - ') > 0 AND regexp_full_match(trim(split_part(txt, ' - ', 1)), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(split_part(txt, ' - ', 1)) AS BIGINT) END AS codigo,
  CASE WHEN instr(txt, ' - ') > 0 THEN substr(txt, instr(txt, ' - ') + 3) ELSE txt END AS nome
FROM s

-- First row of each instalment key in source order (null key parts compare equal).
SELECT grupo, cod_empresa, documento, cod_credor, titulo, source_file, row_no, status_da_parcela
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY grupo, cod_empresa, documento, cod_credor, titulo ORDER BY source_file, row_no) AS rn
  FROM payable_lines) t
WHERE rn = 1

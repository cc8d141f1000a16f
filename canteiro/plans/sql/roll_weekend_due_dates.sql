-- Weekend due dates flagged and moved to the following Monday.
WITH d AS (
  SELECT source_file, row_no,
    TRY_STRPTIME(split_part(trim(data_vencimento), ' ', 1), '%d/%m/%Y')::DATE AS data_vencimento
  FROM payable_lines)
SELECT source_file, row_no, data_vencimento,
  coalesce(isodow(data_vencimento) IN (6, 7), false) AS venc_fds,
  CASE isodow(data_vencimento) WHEN 6 THEN data_vencimento + 2 WHEN 7 THEN data_vencimento + 1
       ELSE data_vencimento END AS vencimento_util
FROM d

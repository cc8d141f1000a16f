-- Instalments to act on as of 2025-06-16 (a Monday): due that day, or due on the weekend
-- before and rolled to that Monday while not paid; after dedupe and document exclusion.
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY grupo, cod_empresa, documento, cod_credor, titulo ORDER BY source_file, row_no) AS rn
    FROM payable_lines) t
  WHERE rn = 1 AND NOT coalesce(trim(documento) IN ('PCT', 'PER', 'PPC'), false)),
typed AS (
  SELECT source_file, row_no,
    TRY_CAST(trim(cod_empresa) AS BIGINT) AS cod_empresa,
    documento,
    TRY_CAST(trim(titulo) AS BIGINT) AS titulo,
    parcela,
    TRY_CAST(trim(cod_credor) AS BIGINT) AS cod_credor,
    credor,
    upper(trim(status_da_parcela)) AS status_da_parcela,
    TRY_STRPTIME(split_part(trim(data_vencimento), ' ', 1), '%d/%m/%Y')::DATE AS data_vencimento,
    TRY_CAST(replace(regexp_replace(saldo_em_aberto, 'R\$|[\s\x{00A0}]|\.', '', 'g'), ',', '.') AS DECIMAL(18,2)) AS saldo_em_aberto
  FROM kept),
rolled AS (
  SELECT *,
    CASE isodow(data_vencimento) WHEN 6 THEN data_vencimento + 2 WHEN 7 THEN data_vencimento + 1
         ELSE data_vencimento END AS vencimento_util,
    coalesce(isodow(data_vencimento) IN (6, 7), false) AS fds
  FROM typed)
SELECT source_file, row_no, cod_empresa, documento, titulo, parcela, cod_credor, credor,
  status_da_parcela, data_vencimento, vencimento_util, saldo_em_aberto,
  fds AND vencimento_util = DATE '2025-06-16' AND coalesce(status_da_parcela = 'VENCIDA', false) AS flag_venc_fds_paga_hoje
FROM rolled
WHERE coalesce(data_vencimento = DATE '2025-06-16', false)
   OR (fds AND vencimento_util = DATE '2025-06-16' AND NOT coalesce(status_da_parcela = 'PAGA', false))

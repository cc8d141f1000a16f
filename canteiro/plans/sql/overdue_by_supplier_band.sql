-- Overdue open balance per creditor and ageing band, after dedupe and document exclusion.
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY grupo, cod_empresa, documento, cod_credor, titulo ORDER BY source_file, row_no) AS rn
    FROM payable_lines) t
  WHERE rn = 1 AND NOT coalesce(trim(documento) IN ('PCT', 'PER', 'PPC'), false)),
typed AS (
  SELECT TRY_CAST(trim(cod_credor) AS BIGINT) AS cod_credor,
         upper(trim(status_da_parcela)) AS status,
         coalesce(TRY_CAST(trim(dias_de_atraso) AS BIGINT), 0) AS dias,
         TRY_CAST(replace(regexp_replace(saldo_em_aberto, 'R\$|[\s\x{00A0}]|\.', '', 'g'), ',', '.') AS DECIMAL(18,2)) AS saldo
  FROM kept)
SELECT cod_credor,
  CASE WHEN dias <= -1 THEN NULL WHEN dias <= 0 THEN 'Em dia' WHEN dias <= 7 THEN '1-7d'
       WHEN dias <= 14 THEN '8-14d' WHEN dias <= 21 THEN '15-21d' WHEN dias <= 28 THEN '22-28d'
       ELSE '29+d' END AS faixa_atraso,
  CAST(sum(coalesce(saldo, 0)) AS DECIMAL(18,2)) AS saldo,
  count(*) AS n_parcelas
FROM typed WHERE status = 'VENCIDA'
GROUP BY ALL

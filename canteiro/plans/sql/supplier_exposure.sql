-- Total open balance per creditor (null creditors as one group) and its balance band.
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY grupo, cod_empresa, documento, cod_credor, titulo ORDER BY source_file, row_no) AS rn
    FROM payable_lines) t
  WHERE rn = 1 AND NOT coalesce(trim(documento) IN ('PCT', 'PER', 'PPC'), false)),
s AS (
  SELECT TRY_CAST(trim(cod_credor) AS BIGINT) AS cod_credor,
    CAST(sum(coalesce(TRY_CAST(replace(regexp_replace(saldo_em_aberto, 'R\$|[\s\x{00A0}]|\.', '', 'g'), ',', '.')
                               AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS saldo_fornecedor
  FROM kept GROUP BY 1)
SELECT cod_credor, saldo_fornecedor,
  CASE WHEN saldo_fornecedor <= 0 THEN NULL WHEN saldo_fornecedor <= 7000 THEN 'A. Até 7 mil'
       WHEN saldo_fornecedor <= 15000 THEN 'B. 7 mil a 15 mil' WHEN saldo_fornecedor <= 20000 THEN 'C. 15 mil a 20 mil'
       WHEN saldo_fornecedor <= 50000 THEN 'D. 20 mil a 50 mil' WHEN saldo_fornecedor <= 100000 THEN 'E. 50 mil a 100 mil'
       ELSE 'F. Acima de 100 mil' END AS faixa_saldo_fornecedor
FROM s

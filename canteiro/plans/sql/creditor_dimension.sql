-- Sentinel INTERNO, then creditors by ascending code with name and tax id of their last row.
WITH c AS (
  SELECT TRY_CAST(trim(cod_credor) AS BIGINT) AS cod_credor, trim(credor) AS credor, cnpj_cpf,
         row_number() OVER (PARTITION BY TRY_CAST(trim(cod_credor) AS BIGINT)
                            ORDER BY source_file DESC, row_no DESC) AS rn
  FROM payable_lines
  WHERE TRY_CAST(trim(cod_credor) AS BIGINT) IS NOT NULL)
SELECT 1::BIGINT AS id_credor, 0::BIGINT AS cod_credor, 'INTERNO' AS credor, NULL::VARCHAR AS cnpj_cpf
UNION ALL
SELECT (1 + row_number() OVER (ORDER BY cod_credor))::BIGINT, cod_credor, credor, cnpj_cpf FROM c WHERE rn = 1

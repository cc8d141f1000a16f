-- Share of purchase rows whose keys parse as codes, per key.
SELECT chave, resolvidas, total, resolvidas::DOUBLE / total AS taxa FROM (
  SELECT 'cod_obra' AS chave, count(TRY_CAST(trim(cod_obra) AS BIGINT)) AS resolvidas, count(*) AS total FROM purchase_lines
  UNION ALL
  SELECT 'cod_insumo', count(TRY_CAST(trim(cod_insumo) AS BIGINT)), count(*) FROM purchase_lines
  UNION ALL
  SELECT 'cod_fornecedor', count(TRY_CAST(trim(cod_fornecedor) AS BIGINT)), count(*) FROM purchase_lines)

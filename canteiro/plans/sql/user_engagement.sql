-- Idle days and tenure as of 2025-06-16, their bands (right-closed upper bounds) and the
-- never-seen and idle-over-90-days flags of every user row.
WITH t AS (
  SELECT source_file, row_no,
    CAST(DATE '2025-06-16' - TRY_STRPTIME(split_part(trim(data_ultimo_acesso), ' ', 1), '%d/%m/%Y')::DATE AS INTEGER) AS dias_inativo,
    CAST(DATE '2025-06-16' - TRY_STRPTIME(split_part(trim(data_ativacao), ' ', 1), '%d/%m/%Y')::DATE AS INTEGER) AS antiguidade
  FROM user_accounts)
SELECT source_file, row_no, dias_inativo, antiguidade,
  CASE WHEN dias_inativo IS NULL THEN 'Nunca acessou' WHEN dias_inativo <= 7 THEN 'Ativo (≤7d)'
       WHEN dias_inativo <= 30 THEN 'Recente (8-30d)' WHEN dias_inativo <= 60 THEN 'Alerta (31-60d)'
       WHEN dias_inativo <= 90 THEN 'Crítico (61-90d)' ELSE 'Inativo (>90d)' END AS faixa_inatividade,
  CASE WHEN antiguidade IS NULL THEN 'Desconhecido' WHEN antiguidade <= 30 THEN 'Novo (≤30d)'
       WHEN antiguidade <= 180 THEN 'Recente (31-180d)' WHEN antiguidade <= 365 THEN 'Intermediário (181-365d)'
       WHEN antiguidade <= 730 THEN 'Experiente (1-2 anos)' ELSE 'Veterano (>2 anos)' END AS faixa_antiguidade,
  dias_inativo IS NULL AS flag_nunca_acessou,
  coalesce(dias_inativo > 90, false) AS flag_inativo_90
FROM t

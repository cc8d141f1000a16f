-- Status, timing and quality flags of every payables row as of 2025-06-16; a predicate on
-- null is false.
WITH t AS (
  SELECT source_file, row_no,
    upper(trim(status_da_parcela)) AS status,
    upper(trim(tipo_de_baixa)) AS baixa,
    lower(trim(parcela_autorizada)) AS autorizada,
    TRY_CAST(trim(dias_de_atraso) AS BIGINT) AS dias,
    TRY_CAST(trim(cod_credor) AS BIGINT) AS cod_credor,
    TRY_STRPTIME(split_part(trim(data_vencimento), ' ', 1), '%d/%m/%Y')::DATE AS due,
    TRY_STRPTIME(split_part(trim(data_do_pagamento), ' ', 1), '%d/%m/%Y')::DATE AS paid
  FROM payable_lines)
SELECT source_file, row_no,
  coalesce(status = 'VENCIDA', false) AS flag_vencida,
  coalesce(status = 'A_VENCER', false) AS flag_a_vencer,
  coalesce(status = 'PAGA', false) AS flag_paga,
  coalesce(baixa = 'SUBSTITUICAO', false) AS flag_substituida,
  coalesce(autorizada = 'sim', false) AS flag_autorizada,
  coalesce(dias >= 15, false) AS flag_critico,
  coalesce(paid < due, false) AS flag_pago_antecipado,
  coalesce(paid > due, false) AS flag_pago_atraso,
  coalesce(due = DATE '2025-06-16', false) AS flag_vence_hoje,
  coalesce(due = DATE '2025-06-15', false) AS flag_venceu_ontem,
  cod_credor IS NULL AS flag_sem_credor
FROM t

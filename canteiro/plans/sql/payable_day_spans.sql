-- Signed day spans between the day-first payables dates (a trailing time is ignored).
WITH d AS (
  SELECT source_file, row_no,
    TRY_STRPTIME(split_part(trim(data_emissao), ' ', 1), '%d/%m/%Y')::DATE AS emissao,
    TRY_STRPTIME(split_part(trim(data_de_cadastro), ' ', 1), '%d/%m/%Y')::DATE AS cadastro,
    TRY_STRPTIME(split_part(trim(data_vencimento), ' ', 1), '%d/%m/%Y')::DATE AS vencimento,
    TRY_STRPTIME(split_part(trim(data_do_pagamento), ' ', 1), '%d/%m/%Y')::DATE AS pagamento
  FROM payable_lines)
SELECT source_file, row_no,
  CAST(cadastro - emissao AS INTEGER) AS emissao_ate_cadastro,
  CAST(vencimento - cadastro AS INTEGER) AS cadastro_ate_vencimento,
  CAST(pagamento - vencimento AS INTEGER) AS vencimento_ate_pagamento,
  CAST(pagamento - cadastro AS INTEGER) AS cadastro_ate_pagamento
FROM d

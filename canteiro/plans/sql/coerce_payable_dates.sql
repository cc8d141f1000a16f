-- Payables date and whole-number columns typed: day-first dates with any time ignored,
-- and only whole numbers as longs; anything else is null.
SELECT source_file, row_no,
  CASE WHEN regexp_full_match(trim(titulo), '[+-]?[0-9]+') THEN TRY_CAST(trim(titulo) AS BIGINT) END AS titulo,
  TRY_STRPTIME(split_part(trim(data_vencimento), ' ', 1), '%d/%m/%Y')::DATE AS data_vencimento,
  TRY_STRPTIME(split_part(trim(data_do_pagamento), ' ', 1), '%d/%m/%Y')::DATE AS data_do_pagamento,
  TRY_STRPTIME(split_part(trim(data_emissao), ' ', 1), '%d/%m/%Y')::DATE AS data_emissao,
  TRY_STRPTIME(split_part(trim(data_de_cadastro), ' ', 1), '%d/%m/%Y')::DATE AS data_de_cadastro,
  CASE WHEN regexp_full_match(trim(dias_de_atraso), '[+-]?[0-9]+') THEN TRY_CAST(trim(dias_de_atraso) AS BIGINT) END AS dias_de_atraso
FROM payable_lines

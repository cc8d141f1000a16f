-- Brazilian money text to decimals: drop R$, all white space and dots, comma as point.
SELECT source_file, row_no,
  TRY_CAST(replace(regexp_replace(valor_bruto, 'R\$|[\s\x{00A0}]|\.', '', 'g'), ',', '.') AS DECIMAL(18,2)) AS valor_bruto,
  TRY_CAST(replace(regexp_replace(valor_liquido, 'R\$|[\s\x{00A0}]|\.', '', 'g'), ',', '.') AS DECIMAL(18,2)) AS valor_liquido,
  TRY_CAST(replace(regexp_replace(valor_da_baixa, 'R\$|[\s\x{00A0}]|\.', '', 'g'), ',', '.') AS DECIMAL(18,2)) AS valor_da_baixa,
  TRY_CAST(replace(regexp_replace(saldo_em_aberto, 'R\$|[\s\x{00A0}]|\.', '', 'g'), ',', '.') AS DECIMAL(18,2)) AS saldo_em_aberto,
  TRY_CAST(replace(regexp_replace(desconto, 'R\$|[\s\x{00A0}]|\.', '', 'g'), ',', '.') AS DECIMAL(18,2)) AS desconto,
  TRY_CAST(replace(regexp_replace(acrescimo, 'R\$|[\s\x{00A0}]|\.', '', 'g'), ',', '.') AS DECIMAL(18,2)) AS acrescimo
FROM payable_lines

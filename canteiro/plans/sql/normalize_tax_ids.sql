-- Provider and company tax ids as bare digits: 12-13 digits padded to 14, up to 10 padded
-- to 11, nothing left is null.
WITH d AS (
  SELECT source_file, row_no,
    regexp_replace(cnpj_cpf, '[^0-9]', '', 'g') AS cpf,
    regexp_replace(cnpj_empresa, '[^0-9]', '', 'g') AS emp
  FROM portal_invoices)
SELECT source_file, row_no,
  CASE WHEN length(cpf) = 0 THEN NULL WHEN length(cpf) BETWEEN 12 AND 13 THEN lpad(cpf, 14, '0')
       WHEN length(cpf) <= 10 THEN lpad(cpf, 11, '0') ELSE cpf END AS cnpj_cpf,
  CASE WHEN length(emp) = 0 THEN NULL WHEN length(emp) BETWEEN 12 AND 13 THEN lpad(emp, 14, '0')
       WHEN length(emp) <= 10 THEN lpad(emp, 11, '0') ELSE emp END AS cnpj_empresa
FROM d

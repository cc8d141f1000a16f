-- Contracts listed more than once, and whether all their rows agree beside their position.
SELECT contrato, count(*) AS n_linhas,
  count(DISTINCT (obras, cod_fornecedor, fornecedor, cpf_cnpj_fornecedor, cod_empresa, empresa,
    objeto_do_contrato, tipo_do_contrato, situacao_do_contrato, situacao_de_autorizacao, total,
    total_medido, saldo, total_mao_de_obra, total_material, data_do_contrato, data_de_inicio,
    data_de_termino)) = 1 AS identicas
FROM contract_lines GROUP BY contrato HAVING count(*) > 1

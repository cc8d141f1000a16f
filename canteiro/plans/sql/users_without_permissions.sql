-- Roster names and user-matrix holders, case-folded, with where each appears.
WITH r AS (SELECT DISTINCT lower(trim(nome)) AS nome FROM user_accounts WHERE nome IS NOT NULL),
h AS (SELECT DISTINCT lower(trim(titular)) AS nome FROM permission_marks
      WHERE starts_with(source_file, 'permissoes_usuarios_') AND titular IS NOT NULL)
SELECT coalesce(r.nome, h.nome) AS nome, r.nome IS NOT NULL AS no_cadastro, h.nome IS NOT NULL AS com_permissao
FROM r FULL OUTER JOIN h ON r.nome = h.nome

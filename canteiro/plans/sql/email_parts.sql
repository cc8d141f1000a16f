-- Lower-cased mail domain ('sem_email' without an at-sign) and local part.
WITH t AS (SELECT source_file, row_no, lower(trim(email)) AS m FROM user_accounts)
SELECT source_file, row_no,
  CASE WHEN coalesce(strpos(m, '@') > 0, false) THEN split_part(m, '@', -1) ELSE 'sem_email' END AS dominio,
  CASE WHEN coalesce(strpos(m, '@') > 0, false) THEN split_part(m, '@', 1) END AS local
FROM t

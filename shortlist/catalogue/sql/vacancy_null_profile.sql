SELECT column_name, n_rows, n_rows - n_filled AS n_null, (n_rows - n_filled) / nullif(n_rows, 0) AS null_share
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM vacancies)
UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))

-- One row per record and catalogue column, with the converted value as text.
SELECT src_order, column_name, cell, cell IS NULL OR (column_name = 'rating_score' AND cell = 'nan') AS is_missing
FROM (
    SELECT src_order, CAST(COLUMNS(* EXCLUDE (src_order)) AS VARCHAR) FROM typed
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (src_order))))

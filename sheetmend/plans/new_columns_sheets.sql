WITH names AS (
    SELECT CASE table_name WHEN 'sheet_2021' THEN '2021' WHEN 'sheet_2022' THEN '2022' ELSE '2023' END AS source,
           column_name, ordinal_position
    FROM information_schema.columns
    WHERE table_name IN ('sheet_2021', 'sheet_2022', 'sheet_2023') AND column_name <> 'line_no'
),
numbered AS (
    SELECT source, column_name,
           CAST(row_number() OVER (PARTITION BY source ORDER BY ordinal_position) AS INTEGER) AS position
    FROM names
),
normal AS (SELECT source, upper(replace(column_name, ' ', '_')) AS column_name, position FROM numbered)
SELECT a.source, a.column_name, a.position
FROM normal a
WHERE a.source > '2021'
  AND NOT EXISTS (SELECT 1 FROM normal b WHERE b.source < a.source AND b.column_name = a.column_name)

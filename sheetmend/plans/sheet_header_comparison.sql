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
holders AS (SELECT column_name, count(DISTINCT source) AS k FROM numbered GROUP BY column_name),
firsts AS (SELECT column_name, min(source) AS fs FROM numbered GROUP BY column_name),
ordered AS (
    SELECT f.column_name, CAST(row_number() OVER (ORDER BY f.fs, n.position) AS INTEGER) AS in_union_order
    FROM firsts f JOIN numbered n ON n.column_name = f.column_name AND n.source = f.fs
)
SELECT n.source, n.column_name, h.k > 1 AS shared, o.in_union_order
FROM numbered n JOIN holders h USING (column_name) JOIN ordered o USING (column_name)

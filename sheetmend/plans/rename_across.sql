WITH RECURSIVE names AS (
    SELECT CASE table_name WHEN 'sheet_2021' THEN '2021' WHEN 'sheet_2022' THEN '2022' ELSE '2023' END AS source,
           column_name, ordinal_position
    FROM information_schema.columns
    WHERE table_name IN ('sheet_2021', 'sheet_2022', 'sheet_2023') AND column_name <> 'line_no'
),
numbered AS (
    SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY ordinal_position) AS INTEGER) AS position,
           column_name AS original_name
    FROM names
),
rules AS (
    SELECT row_number() OVER (ORDER BY seq) AS k,
           upper(replace(old_name, ' ', '_')) AS old_name, upper(replace(new_name, ' ', '_')) AS new_name
    FROM header_renames
),
steps AS (
    SELECT 0 AS k, source, position, original_name, upper(replace(original_name, ' ', '_')) AS name FROM numbered
    UNION ALL
    SELECT s.k + 1, s.source, s.position, s.original_name,
           CASE WHEN s.name = r.old_name THEN r.new_name ELSE s.name END
    FROM steps s JOIN rules r ON r.k = s.k + 1
)
SELECT source, position, original_name, name AS final_name FROM steps
WHERE k = (SELECT coalesce(max(k), 0) FROM rules)

WITH heads AS (
    SELECT file_name, CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS header, list_transform(regexp_extract_all(',' || CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"') THEN replace(c[2:-2], '""', '"') ELSE c END) AS header_cells
    FROM landing_lines WHERE line_no = 1
),
files AS (SELECT file_name, row_number() OVER (ORDER BY file_name) AS source_index FROM heads),
catalog AS (
    SELECT file_name AS source, CAST(source_index AS INTEGER) AS source_index,
           CAST(generate_subscripts(header_cells, 1) AS INTEGER) AS position, unnest(header_cells) AS column_name
    FROM heads JOIN files USING (file_name)
),
data AS (
    SELECT l.file_name, l.line_no, l.line, h.header_cells, list_transform(regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"') THEN replace(c[2:-2], '""', '"') ELSE c END) AS cells
    FROM landing_lines l JOIN heads h USING (file_name)
    WHERE l.line_no > 1 AND l.line <> ''
),
good AS (SELECT * FROM data WHERE len(cells) = len(header_cells)),
cells AS (
    SELECT file_name, line_no, CAST(generate_subscripts(cells, 1) AS INTEGER) AS position,
           unnest(header_cells) AS column_name, unnest(cells) AS value
    FROM good
),
kinds AS (
    SELECT file_name, position,
           CASE WHEN count(*) FILTER (WHERE value <> '') = 0 THEN 'string'
                WHEN bool_and(value = '' OR (regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL)) THEN 'bigint'
                WHEN bool_and(value = '' OR value = 'NaN' OR regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM cells GROUP BY file_name, position
)
SELECT c.file_name, c.line_no, c.position, c.column_name, k.inferred_type,
       CASE WHEN k.inferred_type = 'bigint' AND c.value <> '' THEN TRY_CAST(c.value AS BIGINT) END AS long_value,
       CASE WHEN k.inferred_type = 'double' AND c.value <> '' THEN TRY_CAST(c.value AS DOUBLE) END AS double_value,
       CASE WHEN k.inferred_type = 'string' AND c.value <> '' THEN c.value END AS string_value
FROM cells c JOIN kinds k USING (file_name, position)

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
firsts AS (
    SELECT column_name, min(source_index) AS first_source_index FROM catalog GROUP BY column_name
),
allcols AS (
    SELECT c.column_name, CAST(f.first_source_index AS INTEGER) AS first_source_index,
           CAST(min(c.position) AS INTEGER) AS first_position
    FROM catalog c JOIN firsts f ON c.column_name = f.column_name AND c.source_index = f.first_source_index
    GROUP BY c.column_name, f.first_source_index
),
unioncols AS (
    SELECT *, CAST(row_number() OVER (ORDER BY first_source_index, first_position) AS INTEGER) AS union_position FROM allcols
)
SELECT column_name, first_source_index, first_position, union_position FROM unioncols

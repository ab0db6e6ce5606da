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
located AS (
    SELECT file_name, list_position(list_transform(header_cells, lambda h: upper(replace(trim(h), ' ', '_'))), 'SAMPLE_ID') AS p
    FROM heads
),
samples AS (
    SELECT g.file_name, g.line_no, g.cells[l.p] AS sample_id
    FROM good g JOIN located l USING (file_name) WHERE l.p > 0
),
firsts AS (
    SELECT sample_id, arg_min(file_name, {'f': file_name, 'l': line_no}) AS ff,
           arg_min(line_no, {'f': file_name, 'l': line_no}) AS fl
    FROM samples GROUP BY sample_id
)
SELECT s.file_name, s.line_no, s.sample_id, f.ff AS first_file_name, f.fl AS first_line_no
FROM samples s JOIN firsts f USING (sample_id)
WHERE (s.file_name, s.line_no) <> (f.ff, f.fl)

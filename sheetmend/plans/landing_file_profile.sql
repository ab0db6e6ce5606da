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
good AS (SELECT * FROM data WHERE len(cells) = len(header_cells))
SELECT h.file_name, h.header, CAST(len(h.header_cells) AS INTEGER) AS header_cells,
       count(l.line_no) AS data_lines,
       count(l.line_no) FILTER (WHERE l.line <> '' AND len(d.cells) = len(h.header_cells)) AS well_formed,
       count(l.line_no) FILTER (WHERE l.line <> '' AND len(d.cells) <> len(h.header_cells)) AS quarantined,
       count(l.line_no) FILTER (WHERE l.line = '') AS blank_lines
FROM heads h
LEFT JOIN landing_lines l ON l.file_name = h.file_name AND l.line_no > 1
LEFT JOIN data d ON d.file_name = l.file_name AND d.line_no = l.line_no
GROUP BY h.file_name, h.header, h.header_cells

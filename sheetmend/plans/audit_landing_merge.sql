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
wide AS (
    SELECT file_name, line_no, CASE WHEN list_position(list_reverse(header_cells), 'Sample_ID') > 0 THEN cells[len(header_cells) - list_position(list_reverse(header_cells), 'Sample_ID') + 1] ELSE '' END AS "Sample_ID", CASE WHEN list_position(list_reverse(header_cells), 'Region') > 0 THEN cells[len(header_cells) - list_position(list_reverse(header_cells), 'Region') + 1] ELSE '' END AS "Region", CASE WHEN list_position(list_reverse(header_cells), 'Region_code') > 0 THEN cells[len(header_cells) - list_position(list_reverse(header_cells), 'Region_code') + 1] ELSE '' END AS "Region_code", CASE WHEN list_position(list_reverse(header_cells), 'District') > 0 THEN cells[len(header_cells) - list_position(list_reverse(header_cells), 'District') + 1] ELSE '' END AS "District", CASE WHEN list_position(list_reverse(header_cells), 'District_code') > 0 THEN cells[len(header_cells) - list_position(list_reverse(header_cells), 'District_code') + 1] ELSE '' END AS "District_code", CASE WHEN list_position(list_reverse(header_cells), 'HFname') > 0 THEN cells[len(header_cells) - list_position(list_reverse(header_cells), 'HFname') + 1] ELSE '' END AS "HFname", CASE WHEN list_position(list_reverse(header_cells), 'latitude') > 0 THEN cells[len(header_cells) - list_position(list_reverse(header_cells), 'latitude') + 1] ELSE '' END AS "latitude", CASE WHEN list_position(list_reverse(header_cells), 'longitude') > 0 THEN cells[len(header_cells) - list_position(list_reverse(header_cells), 'longitude') + 1] ELSE '' END AS "longitude", CASE WHEN list_position(list_reverse(header_cells), 'HF_code') > 0 THEN cells[len(header_cells) - list_position(list_reverse(header_cells), 'HF_code') + 1] ELSE '' END AS "HF_code"
    FROM good
),
long AS (
    SELECT file_name, line_no, "Sample_ID" AS sample, 'Region' AS pairing_type, "Region" AS "1st_value", "Region_code" AS obs_value FROM wide
    UNION ALL
    SELECT file_name, line_no, "Sample_ID" AS sample, 'District' AS pairing_type, "District" AS "1st_value", "District_code" AS obs_value FROM wide
    UNION ALL
    SELECT file_name, line_no, "Sample_ID" AS sample, 'HF_lat' AS pairing_type, "HFname" AS "1st_value", "latitude" AS obs_value FROM wide
    UNION ALL
    SELECT file_name, line_no, "Sample_ID" AS sample, 'HF_long' AS pairing_type, "HFname" AS "1st_value", "longitude" AS obs_value FROM wide
    UNION ALL
    SELECT file_name, line_no, "Sample_ID" AS sample, 'coordinates' AS pairing_type, "latitude" AS "1st_value", "longitude" AS obs_value FROM wide
    UNION ALL
    SELECT file_name, line_no, "Sample_ID" AS sample, 'HF_codes' AS pairing_type, "HF_code" AS "1st_value", "HFname" AS obs_value FROM wide
),
expected AS (
    SELECT pairing_type, "1st_value", arg_min(obs_value, {'f': file_name, 'l': line_no}) AS exp_value
    FROM long GROUP BY ALL
)
SELECT l.file_name, l.line_no, l.sample, l.pairing_type, l."1st_value", l.obs_value, e.exp_value
FROM long l JOIN expected e USING (pairing_type, "1st_value")
WHERE l.obs_value <> e.exp_value

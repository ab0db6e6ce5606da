WITH long AS (
    SELECT line_no, 'Region: ' || Region AS current, '' AS prefix FROM audit_sheet
    UNION ALL
    SELECT line_no, 'District: ' || District AS current, 'Region: ' || Region || '.  ' AS prefix FROM audit_sheet
    UNION ALL
    SELECT line_no, 'HFname: ' || HFname AS current, 'Region: ' || Region || '.  ' || 'District: ' || District || '.  ' AS prefix FROM audit_sheet
    UNION ALL
    SELECT line_no, 'latitude: ' || latitude AS current, 'Region: ' || Region || '.  ' || 'District: ' || District || '.  ' || 'HFname: ' || HFname || '.  ' AS prefix FROM audit_sheet
    UNION ALL
    SELECT line_no, 'longitude: ' || longitude AS current, 'Region: ' || Region || '.  ' || 'District: ' || District || '.  ' || 'HFname: ' || HFname || '.  ' || 'latitude: ' || latitude || '.  ' AS prefix FROM audit_sheet
),
per_path AS (SELECT current, prefix, count(*) AS rows, min(line_no) AS first_line_no FROM long GROUP BY ALL),
paths AS (SELECT current, count(*) AS paths FROM per_path GROUP BY current)
SELECT p.current, p.prefix, p.rows, p.first_line_no, n.paths
FROM per_path p JOIN paths n USING (current)
WHERE n.paths > 1

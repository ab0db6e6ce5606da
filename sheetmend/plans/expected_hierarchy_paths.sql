WITH long AS (
    SELECT line_no, Sample_ID AS sample, 'Region: ' || Region AS current, '' AS prefix FROM audit_sheet
    UNION ALL
    SELECT line_no, Sample_ID AS sample, 'District: ' || District AS current, 'Region: ' || Region || '.  ' AS prefix FROM audit_sheet
    UNION ALL
    SELECT line_no, Sample_ID AS sample, 'HFname: ' || HFname AS current, 'Region: ' || Region || '.  ' || 'District: ' || District || '.  ' AS prefix FROM audit_sheet
    UNION ALL
    SELECT line_no, Sample_ID AS sample, 'latitude: ' || latitude AS current, 'Region: ' || Region || '.  ' || 'District: ' || District || '.  ' || 'HFname: ' || HFname || '.  ' AS prefix FROM audit_sheet
    UNION ALL
    SELECT line_no, Sample_ID AS sample, 'longitude: ' || longitude AS current, 'Region: ' || Region || '.  ' || 'District: ' || District || '.  ' || 'HFname: ' || HFname || '.  ' || 'latitude: ' || latitude || '.  ' AS prefix FROM audit_sheet
)
SELECT current, arg_min(prefix, line_no) AS exp_prefix, min(line_no) AS first_line_no, count(*) AS rows
FROM long GROUP BY current

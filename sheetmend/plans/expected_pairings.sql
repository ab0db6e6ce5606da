WITH long AS (
    SELECT line_no, Sample_ID AS sample, 'Region' AS pairing_type, Region AS "1st_value", Region_code AS obs_value FROM audit_sheet
    UNION ALL
    SELECT line_no, Sample_ID AS sample, 'District' AS pairing_type, District AS "1st_value", District_code AS obs_value FROM audit_sheet
    UNION ALL
    SELECT line_no, Sample_ID AS sample, 'HF_lat' AS pairing_type, HFname AS "1st_value", latitude AS obs_value FROM audit_sheet
    UNION ALL
    SELECT line_no, Sample_ID AS sample, 'HF_long' AS pairing_type, HFname AS "1st_value", longitude AS obs_value FROM audit_sheet
    UNION ALL
    SELECT line_no, Sample_ID AS sample, 'coordinates' AS pairing_type, latitude AS "1st_value", longitude AS obs_value FROM audit_sheet
    UNION ALL
    SELECT line_no, Sample_ID AS sample, 'HF_codes' AS pairing_type, HF_code AS "1st_value", HFname AS obs_value FROM audit_sheet
),
expected AS (
    SELECT pairing_type, "1st_value", arg_min(obs_value, line_no) AS exp_value FROM long GROUP BY ALL
)
SELECT * FROM expected

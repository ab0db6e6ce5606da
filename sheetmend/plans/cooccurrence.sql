WITH pairs AS (
    SELECT 'Sample_ID' AS first_header, Sample_ID AS first_value, 'Region' AS second_header, Region AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Sample_ID' AS first_header, Sample_ID AS first_value, 'Region_code' AS second_header, Region_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Sample_ID' AS first_header, Sample_ID AS first_value, 'District' AS second_header, District AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Sample_ID' AS first_header, Sample_ID AS first_value, 'District_code' AS second_header, District_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Sample_ID' AS first_header, Sample_ID AS first_value, 'HFname' AS second_header, HFname AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Sample_ID' AS first_header, Sample_ID AS first_value, 'HF_code' AS second_header, HF_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Sample_ID' AS first_header, Sample_ID AS first_value, 'latitude' AS second_header, latitude AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Sample_ID' AS first_header, Sample_ID AS first_value, 'longitude' AS second_header, longitude AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Sample_ID' AS first_header, Sample_ID AS first_value, 'Sex' AS second_header, Sex AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Sample_ID' AS first_header, Sample_ID AS first_value, 'Age' AS second_header, Age AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Sample_ID' AS first_header, Sample_ID AS first_value, 'Collection_date' AS second_header, Collection_date AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Region' AS first_header, Region AS first_value, 'Sample_ID' AS second_header, Sample_ID AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Region' AS first_header, Region AS first_value, 'Region_code' AS second_header, Region_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Region' AS first_header, Region AS first_value, 'District' AS second_header, District AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Region' AS first_header, Region AS first_value, 'District_code' AS second_header, District_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Region' AS first_header, Region AS first_value, 'HFname' AS second_header, HFname AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Region' AS first_header, Region AS first_value, 'HF_code' AS second_header, HF_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Region' AS first_header, Region AS first_value, 'latitude' AS second_header, latitude AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Region' AS first_header, Region AS first_value, 'longitude' AS second_header, longitude AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Region' AS first_header, Region AS first_value, 'Sex' AS second_header, Sex AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Region' AS first_header, Region AS first_value, 'Age' AS second_header, Age AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Region' AS first_header, Region AS first_value, 'Collection_date' AS second_header, Collection_date AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Region_code' AS first_header, Region_code AS first_value, 'Sample_ID' AS second_header, Sample_ID AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Region_code' AS first_header, Region_code AS first_value, 'Region' AS second_header, Region AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Region_code' AS first_header, Region_code AS first_value, 'District' AS second_header, District AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Region_code' AS first_header, Region_code AS first_value, 'District_code' AS second_header, District_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Region_code' AS first_header, Region_code AS first_value, 'HFname' AS second_header, HFname AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Region_code' AS first_header, Region_code AS first_value, 'HF_code' AS second_header, HF_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Region_code' AS first_header, Region_code AS first_value, 'latitude' AS second_header, latitude AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Region_code' AS first_header, Region_code AS first_value, 'longitude' AS second_header, longitude AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Region_code' AS first_header, Region_code AS first_value, 'Sex' AS second_header, Sex AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Region_code' AS first_header, Region_code AS first_value, 'Age' AS second_header, Age AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Region_code' AS first_header, Region_code AS first_value, 'Collection_date' AS second_header, Collection_date AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'District' AS first_header, District AS first_value, 'Sample_ID' AS second_header, Sample_ID AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'District' AS first_header, District AS first_value, 'Region' AS second_header, Region AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'District' AS first_header, District AS first_value, 'Region_code' AS second_header, Region_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'District' AS first_header, District AS first_value, 'District_code' AS second_header, District_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'District' AS first_header, District AS first_value, 'HFname' AS second_header, HFname AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'District' AS first_header, District AS first_value, 'HF_code' AS second_header, HF_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'District' AS first_header, District AS first_value, 'latitude' AS second_header, latitude AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'District' AS first_header, District AS first_value, 'longitude' AS second_header, longitude AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'District' AS first_header, District AS first_value, 'Sex' AS second_header, Sex AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'District' AS first_header, District AS first_value, 'Age' AS second_header, Age AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'District' AS first_header, District AS first_value, 'Collection_date' AS second_header, Collection_date AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'District_code' AS first_header, District_code AS first_value, 'Sample_ID' AS second_header, Sample_ID AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'District_code' AS first_header, District_code AS first_value, 'Region' AS second_header, Region AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'District_code' AS first_header, District_code AS first_value, 'Region_code' AS second_header, Region_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'District_code' AS first_header, District_code AS first_value, 'District' AS second_header, District AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'District_code' AS first_header, District_code AS first_value, 'HFname' AS second_header, HFname AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'District_code' AS first_header, District_code AS first_value, 'HF_code' AS second_header, HF_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'District_code' AS first_header, District_code AS first_value, 'latitude' AS second_header, latitude AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'District_code' AS first_header, District_code AS first_value, 'longitude' AS second_header, longitude AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'District_code' AS first_header, District_code AS first_value, 'Sex' AS second_header, Sex AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'District_code' AS first_header, District_code AS first_value, 'Age' AS second_header, Age AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'District_code' AS first_header, District_code AS first_value, 'Collection_date' AS second_header, Collection_date AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'HFname' AS first_header, HFname AS first_value, 'Sample_ID' AS second_header, Sample_ID AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'HFname' AS first_header, HFname AS first_value, 'Region' AS second_header, Region AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'HFname' AS first_header, HFname AS first_value, 'Region_code' AS second_header, Region_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'HFname' AS first_header, HFname AS first_value, 'District' AS second_header, District AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'HFname' AS first_header, HFname AS first_value, 'District_code' AS second_header, District_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'HFname' AS first_header, HFname AS first_value, 'HF_code' AS second_header, HF_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'HFname' AS first_header, HFname AS first_value, 'latitude' AS second_header, latitude AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'HFname' AS first_header, HFname AS first_value, 'longitude' AS second_header, longitude AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'HFname' AS first_header, HFname AS first_value, 'Sex' AS second_header, Sex AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'HFname' AS first_header, HFname AS first_value, 'Age' AS second_header, Age AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'HFname' AS first_header, HFname AS first_value, 'Collection_date' AS second_header, Collection_date AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'HF_code' AS first_header, HF_code AS first_value, 'Sample_ID' AS second_header, Sample_ID AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'HF_code' AS first_header, HF_code AS first_value, 'Region' AS second_header, Region AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'HF_code' AS first_header, HF_code AS first_value, 'Region_code' AS second_header, Region_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'HF_code' AS first_header, HF_code AS first_value, 'District' AS second_header, District AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'HF_code' AS first_header, HF_code AS first_value, 'District_code' AS second_header, District_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'HF_code' AS first_header, HF_code AS first_value, 'HFname' AS second_header, HFname AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'HF_code' AS first_header, HF_code AS first_value, 'latitude' AS second_header, latitude AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'HF_code' AS first_header, HF_code AS first_value, 'longitude' AS second_header, longitude AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'HF_code' AS first_header, HF_code AS first_value, 'Sex' AS second_header, Sex AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'HF_code' AS first_header, HF_code AS first_value, 'Age' AS second_header, Age AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'HF_code' AS first_header, HF_code AS first_value, 'Collection_date' AS second_header, Collection_date AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'latitude' AS first_header, latitude AS first_value, 'Sample_ID' AS second_header, Sample_ID AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'latitude' AS first_header, latitude AS first_value, 'Region' AS second_header, Region AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'latitude' AS first_header, latitude AS first_value, 'Region_code' AS second_header, Region_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'latitude' AS first_header, latitude AS first_value, 'District' AS second_header, District AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'latitude' AS first_header, latitude AS first_value, 'District_code' AS second_header, District_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'latitude' AS first_header, latitude AS first_value, 'HFname' AS second_header, HFname AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'latitude' AS first_header, latitude AS first_value, 'HF_code' AS second_header, HF_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'latitude' AS first_header, latitude AS first_value, 'longitude' AS second_header, longitude AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'latitude' AS first_header, latitude AS first_value, 'Sex' AS second_header, Sex AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'latitude' AS first_header, latitude AS first_value, 'Age' AS second_header, Age AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'latitude' AS first_header, latitude AS first_value, 'Collection_date' AS second_header, Collection_date AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'longitude' AS first_header, longitude AS first_value, 'Sample_ID' AS second_header, Sample_ID AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'longitude' AS first_header, longitude AS first_value, 'Region' AS second_header, Region AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'longitude' AS first_header, longitude AS first_value, 'Region_code' AS second_header, Region_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'longitude' AS first_header, longitude AS first_value, 'District' AS second_header, District AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'longitude' AS first_header, longitude AS first_value, 'District_code' AS second_header, District_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'longitude' AS first_header, longitude AS first_value, 'HFname' AS second_header, HFname AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'longitude' AS first_header, longitude AS first_value, 'HF_code' AS second_header, HF_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'longitude' AS first_header, longitude AS first_value, 'latitude' AS second_header, latitude AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'longitude' AS first_header, longitude AS first_value, 'Sex' AS second_header, Sex AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'longitude' AS first_header, longitude AS first_value, 'Age' AS second_header, Age AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'longitude' AS first_header, longitude AS first_value, 'Collection_date' AS second_header, Collection_date AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Sex' AS first_header, Sex AS first_value, 'Sample_ID' AS second_header, Sample_ID AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Sex' AS first_header, Sex AS first_value, 'Region' AS second_header, Region AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Sex' AS first_header, Sex AS first_value, 'Region_code' AS second_header, Region_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Sex' AS first_header, Sex AS first_value, 'District' AS second_header, District AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Sex' AS first_header, Sex AS first_value, 'District_code' AS second_header, District_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Sex' AS first_header, Sex AS first_value, 'HFname' AS second_header, HFname AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Sex' AS first_header, Sex AS first_value, 'HF_code' AS second_header, HF_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Sex' AS first_header, Sex AS first_value, 'latitude' AS second_header, latitude AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Sex' AS first_header, Sex AS first_value, 'longitude' AS second_header, longitude AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Sex' AS first_header, Sex AS first_value, 'Age' AS second_header, Age AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Sex' AS first_header, Sex AS first_value, 'Collection_date' AS second_header, Collection_date AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Age' AS first_header, Age AS first_value, 'Sample_ID' AS second_header, Sample_ID AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Age' AS first_header, Age AS first_value, 'Region' AS second_header, Region AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Age' AS first_header, Age AS first_value, 'Region_code' AS second_header, Region_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Age' AS first_header, Age AS first_value, 'District' AS second_header, District AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Age' AS first_header, Age AS first_value, 'District_code' AS second_header, District_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Age' AS first_header, Age AS first_value, 'HFname' AS second_header, HFname AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Age' AS first_header, Age AS first_value, 'HF_code' AS second_header, HF_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Age' AS first_header, Age AS first_value, 'latitude' AS second_header, latitude AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Age' AS first_header, Age AS first_value, 'longitude' AS second_header, longitude AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Age' AS first_header, Age AS first_value, 'Sex' AS second_header, Sex AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Age' AS first_header, Age AS first_value, 'Collection_date' AS second_header, Collection_date AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Collection_date' AS first_header, Collection_date AS first_value, 'Sample_ID' AS second_header, Sample_ID AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Collection_date' AS first_header, Collection_date AS first_value, 'Region' AS second_header, Region AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Collection_date' AS first_header, Collection_date AS first_value, 'Region_code' AS second_header, Region_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Collection_date' AS first_header, Collection_date AS first_value, 'District' AS second_header, District AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Collection_date' AS first_header, Collection_date AS first_value, 'District_code' AS second_header, District_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Collection_date' AS first_header, Collection_date AS first_value, 'HFname' AS second_header, HFname AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Collection_date' AS first_header, Collection_date AS first_value, 'HF_code' AS second_header, HF_code AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Collection_date' AS first_header, Collection_date AS first_value, 'latitude' AS second_header, latitude AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Collection_date' AS first_header, Collection_date AS first_value, 'longitude' AS second_header, longitude AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Collection_date' AS first_header, Collection_date AS first_value, 'Sex' AS second_header, Sex AS second_value FROM audit_sheet
    UNION ALL
    SELECT 'Collection_date' AS first_header, Collection_date AS first_value, 'Age' AS second_header, Age AS second_value FROM audit_sheet
),
counts AS (
    SELECT first_header, first_value, second_header, second_value, CAST(count(*) AS BIGINT) AS count FROM pairs GROUP BY ALL
)
SELECT * FROM counts

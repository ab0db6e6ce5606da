SELECT '2021' AS source, line_no, 1 AS union_position, 'Sample_ID' AS column_name, coalesce(CAST("Sample_ID" AS VARCHAR), '') AS value FROM sheet_2021
UNION ALL
SELECT '2021' AS source, line_no, 2 AS union_position, 'Region' AS column_name, coalesce(CAST("Region" AS VARCHAR), '') AS value FROM sheet_2021
UNION ALL
SELECT '2021' AS source, line_no, 3 AS union_position, 'District' AS column_name, coalesce(CAST("District" AS VARCHAR), '') AS value FROM sheet_2021
UNION ALL
SELECT '2021' AS source, line_no, 4 AS union_position, 'HF_name' AS column_name, coalesce(CAST("HF_name" AS VARCHAR), '') AS value FROM sheet_2021
UNION ALL
SELECT '2021' AS source, line_no, 5 AS union_position, 'latitude' AS column_name, coalesce(CASE WHEN isnan("latitude") THEN 'NaN' ELSE CAST("latitude" AS VARCHAR) END, '') AS value FROM sheet_2021
UNION ALL
SELECT '2021' AS source, line_no, 6 AS union_position, 'longitude' AS column_name, coalesce(CASE WHEN isnan("longitude") THEN 'NaN' ELSE CAST("longitude" AS VARCHAR) END, '') AS value FROM sheet_2021
UNION ALL
SELECT '2021' AS source, line_no, 7 AS union_position, 'Collection_Date' AS column_name, coalesce(CAST("Collection_Date" AS VARCHAR), '') AS value FROM sheet_2021
UNION ALL
SELECT '2021' AS source, line_no, 8 AS union_position, 'sample_id' AS column_name, '' AS value FROM sheet_2021
UNION ALL
SELECT '2021' AS source, line_no, 9 AS union_position, 'Facility' AS column_name, '' AS value FROM sheet_2021
UNION ALL
SELECT '2021' AS source, line_no, 10 AS union_position, 'Age' AS column_name, '' AS value FROM sheet_2021
UNION ALL
SELECT '2021' AS source, line_no, 11 AS union_position, 'collection_date' AS column_name, '' AS value FROM sheet_2021
UNION ALL
SELECT '2021' AS source, line_no, 12 AS union_position, 'SAMPLE_ID' AS column_name, '' AS value FROM sheet_2021
UNION ALL
SELECT '2021' AS source, line_no, 13 AS union_position, 'Region_code' AS column_name, '' AS value FROM sheet_2021
UNION ALL
SELECT '2021' AS source, line_no, 14 AS union_position, 'District_code' AS column_name, '' AS value FROM sheet_2021
UNION ALL
SELECT '2021' AS source, line_no, 15 AS union_position, 'HF_code' AS column_name, '' AS value FROM sheet_2021
UNION ALL
SELECT '2021' AS source, line_no, 16 AS union_position, 'Sex' AS column_name, '' AS value FROM sheet_2021
UNION ALL
SELECT '2021' AS source, line_no, 17 AS union_position, 'Comments' AS column_name, '' AS value FROM sheet_2021
UNION ALL
SELECT '2022' AS source, line_no, 1 AS union_position, 'Sample_ID' AS column_name, '' AS value FROM sheet_2022
UNION ALL
SELECT '2022' AS source, line_no, 2 AS union_position, 'Region' AS column_name, coalesce(CAST("Region" AS VARCHAR), '') AS value FROM sheet_2022
UNION ALL
SELECT '2022' AS source, line_no, 3 AS union_position, 'District' AS column_name, coalesce(CAST("District" AS VARCHAR), '') AS value FROM sheet_2022
UNION ALL
SELECT '2022' AS source, line_no, 4 AS union_position, 'HF_name' AS column_name, '' AS value FROM sheet_2022
UNION ALL
SELECT '2022' AS source, line_no, 5 AS union_position, 'latitude' AS column_name, coalesce(CASE WHEN isnan("latitude") THEN 'NaN' ELSE CAST("latitude" AS VARCHAR) END, '') AS value FROM sheet_2022
UNION ALL
SELECT '2022' AS source, line_no, 6 AS union_position, 'longitude' AS column_name, coalesce(CASE WHEN isnan("longitude") THEN 'NaN' ELSE CAST("longitude" AS VARCHAR) END, '') AS value FROM sheet_2022
UNION ALL
SELECT '2022' AS source, line_no, 7 AS union_position, 'Collection_Date' AS column_name, '' AS value FROM sheet_2022
UNION ALL
SELECT '2022' AS source, line_no, 8 AS union_position, 'sample_id' AS column_name, coalesce(CAST("sample_id" AS VARCHAR), '') AS value FROM sheet_2022
UNION ALL
SELECT '2022' AS source, line_no, 9 AS union_position, 'Facility' AS column_name, coalesce(CAST("Facility" AS VARCHAR), '') AS value FROM sheet_2022
UNION ALL
SELECT '2022' AS source, line_no, 10 AS union_position, 'Age' AS column_name, coalesce(CAST("Age" AS VARCHAR), '') AS value FROM sheet_2022
UNION ALL
SELECT '2022' AS source, line_no, 11 AS union_position, 'collection_date' AS column_name, coalesce(CAST("collection_date" AS VARCHAR), '') AS value FROM sheet_2022
UNION ALL
SELECT '2022' AS source, line_no, 12 AS union_position, 'SAMPLE_ID' AS column_name, '' AS value FROM sheet_2022
UNION ALL
SELECT '2022' AS source, line_no, 13 AS union_position, 'Region_code' AS column_name, '' AS value FROM sheet_2022
UNION ALL
SELECT '2022' AS source, line_no, 14 AS union_position, 'District_code' AS column_name, '' AS value FROM sheet_2022
UNION ALL
SELECT '2022' AS source, line_no, 15 AS union_position, 'HF_code' AS column_name, '' AS value FROM sheet_2022
UNION ALL
SELECT '2022' AS source, line_no, 16 AS union_position, 'Sex' AS column_name, '' AS value FROM sheet_2022
UNION ALL
SELECT '2022' AS source, line_no, 17 AS union_position, 'Comments' AS column_name, '' AS value FROM sheet_2022
UNION ALL
SELECT '2023' AS source, line_no, 1 AS union_position, 'Sample_ID' AS column_name, '' AS value FROM sheet_2023
UNION ALL
SELECT '2023' AS source, line_no, 2 AS union_position, 'Region' AS column_name, coalesce(CAST("Region" AS VARCHAR), '') AS value FROM sheet_2023
UNION ALL
SELECT '2023' AS source, line_no, 3 AS union_position, 'District' AS column_name, coalesce(CAST("District" AS VARCHAR), '') AS value FROM sheet_2023
UNION ALL
SELECT '2023' AS source, line_no, 4 AS union_position, 'HF_name' AS column_name, coalesce(CAST("HF_name" AS VARCHAR), '') AS value FROM sheet_2023
UNION ALL
SELECT '2023' AS source, line_no, 5 AS union_position, 'latitude' AS column_name, coalesce(CASE WHEN isnan("latitude") THEN 'NaN' ELSE CAST("latitude" AS VARCHAR) END, '') AS value FROM sheet_2023
UNION ALL
SELECT '2023' AS source, line_no, 6 AS union_position, 'longitude' AS column_name, coalesce(CASE WHEN isnan("longitude") THEN 'NaN' ELSE CAST("longitude" AS VARCHAR) END, '') AS value FROM sheet_2023
UNION ALL
SELECT '2023' AS source, line_no, 7 AS union_position, 'Collection_Date' AS column_name, coalesce(CAST("Collection_Date" AS VARCHAR), '') AS value FROM sheet_2023
UNION ALL
SELECT '2023' AS source, line_no, 8 AS union_position, 'sample_id' AS column_name, '' AS value FROM sheet_2023
UNION ALL
SELECT '2023' AS source, line_no, 9 AS union_position, 'Facility' AS column_name, '' AS value FROM sheet_2023
UNION ALL
SELECT '2023' AS source, line_no, 10 AS union_position, 'Age' AS column_name, coalesce(CAST("Age" AS VARCHAR), '') AS value FROM sheet_2023
UNION ALL
SELECT '2023' AS source, line_no, 11 AS union_position, 'collection_date' AS column_name, '' AS value FROM sheet_2023
UNION ALL
SELECT '2023' AS source, line_no, 12 AS union_position, 'SAMPLE_ID' AS column_name, coalesce(CAST("SAMPLE_ID" AS VARCHAR), '') AS value FROM sheet_2023
UNION ALL
SELECT '2023' AS source, line_no, 13 AS union_position, 'Region_code' AS column_name, coalesce(CAST("Region_code" AS VARCHAR), '') AS value FROM sheet_2023
UNION ALL
SELECT '2023' AS source, line_no, 14 AS union_position, 'District_code' AS column_name, coalesce(CAST("District_code" AS VARCHAR), '') AS value FROM sheet_2023
UNION ALL
SELECT '2023' AS source, line_no, 15 AS union_position, 'HF_code' AS column_name, coalesce(CAST("HF_code" AS VARCHAR), '') AS value FROM sheet_2023
UNION ALL
SELECT '2023' AS source, line_no, 16 AS union_position, 'Sex' AS column_name, coalesce(CAST("Sex" AS VARCHAR), '') AS value FROM sheet_2023
UNION ALL
SELECT '2023' AS source, line_no, 17 AS union_position, 'Comments' AS column_name, coalesce(CAST("Comments" AS VARCHAR), '') AS value FROM sheet_2023

WITH merged AS (
    SELECT '2021' AS SOURCE, line_no AS LINE_NO, Sample_ID AS SAMPLE_ID, Region AS REGION,
           District AS DISTRICT, HF_name AS HF_NAME, latitude AS LATITUDE, longitude AS LONGITUDE,
           Collection_Date AS COLLECTION_DATE, CAST(NULL AS VARCHAR) AS AGE,
           CAST(NULL AS VARCHAR) AS REGION_CODE, CAST(NULL AS VARCHAR) AS DISTRICT_CODE,
           CAST(NULL AS VARCHAR) AS HF_CODE, CAST(NULL AS VARCHAR) AS SEX, CAST(NULL AS VARCHAR) AS NOTES
    FROM sheet_2021
    UNION ALL
    SELECT '2022', line_no, sample_id, Region, District, Facility, latitude, longitude,
           collection_date, CAST(Age AS VARCHAR), NULL, NULL, NULL, NULL, NULL
    FROM sheet_2022
    UNION ALL
    SELECT '2023', line_no, SAMPLE_ID, Region, District, HF_name, latitude, longitude,
           Collection_Date, Age, Region_code, District_code, HF_code, Sex, Comments
    FROM sheet_2023
),
counted AS (SELECT *, count(*) OVER (PARTITION BY SAMPLE_ID) AS n FROM merged),
uniq AS (SELECT * EXCLUDE (n) FROM counted WHERE n = 1),
inv AS (
SELECT HF_NAME, CASE WHEN isnan(LATITUDE) OR isinf(LATITUDE) THEN NULL ELSE CAST(CAST(LATITUDE AS VARCHAR) AS DECIMAL(38,4)) END AS LATITUDE, CASE WHEN isnan(LONGITUDE) OR isinf(LONGITUDE) THEN NULL ELSE CAST(CAST(LONGITUDE AS VARCHAR) AS DECIMAL(38,4)) END AS LONGITUDE, count(*) AS len
FROM uniq GROUP BY ALL
)
SELECT HF_NAME, LATITUDE, LONGITUDE, len FROM (SELECT *, count(*) OVER (PARTITION BY HF_NAME) AS k FROM inv) WHERE k > 1

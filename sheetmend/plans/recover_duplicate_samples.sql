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
copies AS (
    SELECT SAMPLE_ID, nullif(REGION, '') AS REGION,
           nullif(DISTRICT, '') AS DISTRICT,
           nullif(HF_NAME, '') AS HF_NAME,
           CASE WHEN isnan(LATITUDE) OR isinf(LATITUDE) THEN NULL ELSE CAST(CAST(LATITUDE AS VARCHAR) AS DECIMAL(38,4)) END AS LATITUDE,
           CASE WHEN isnan(LONGITUDE) OR isinf(LONGITUDE) THEN NULL ELSE CAST(CAST(LONGITUDE AS VARCHAR) AS DECIMAL(38,4)) END AS LONGITUDE,
           nullif(COLLECTION_DATE, '') AS COLLECTION_DATE,
           nullif(AGE, '') AS AGE,
           nullif(REGION_CODE, '') AS REGION_CODE,
           nullif(DISTRICT_CODE, '') AS DISTRICT_CODE,
           nullif(HF_CODE, '') AS HF_CODE,
           nullif(SEX, '') AS SEX,
           nullif(NOTES, '') AS NOTES
    FROM counted WHERE n > 1 AND SAMPLE_ID IS NOT NULL
)
SELECT SAMPLE_ID, count(*) AS rows,
       list_filter([CASE WHEN count(DISTINCT REGION) > 1 THEN 'REGION' END,
                    CASE WHEN count(DISTINCT DISTRICT) > 1 THEN 'DISTRICT' END,
                    CASE WHEN count(DISTINCT HF_NAME) > 1 THEN 'HF_NAME' END,
                    CASE WHEN count(DISTINCT LATITUDE) > 1 THEN 'LATITUDE' END,
                    CASE WHEN count(DISTINCT LONGITUDE) > 1 THEN 'LONGITUDE' END,
                    CASE WHEN count(DISTINCT COLLECTION_DATE) > 1 THEN 'COLLECTION_DATE' END,
                    CASE WHEN count(DISTINCT AGE) > 1 THEN 'AGE' END,
                    CASE WHEN count(DISTINCT REGION_CODE) > 1 THEN 'REGION_CODE' END,
                    CASE WHEN count(DISTINCT DISTRICT_CODE) > 1 THEN 'DISTRICT_CODE' END,
                    CASE WHEN count(DISTINCT HF_CODE) > 1 THEN 'HF_CODE' END,
                    CASE WHEN count(DISTINCT SEX) > 1 THEN 'SEX' END,
                    CASE WHEN count(DISTINCT NOTES) > 1 THEN 'NOTES' END], lambda c: c IS NOT NULL) AS conflicts,
       CASE WHEN count(DISTINCT REGION) = 1 THEN any_value(REGION) END AS REGION,
       CASE WHEN count(DISTINCT DISTRICT) = 1 THEN any_value(DISTRICT) END AS DISTRICT,
       CASE WHEN count(DISTINCT HF_NAME) = 1 THEN any_value(HF_NAME) END AS HF_NAME,
       CASE WHEN count(DISTINCT LATITUDE) = 1 THEN any_value(LATITUDE) END AS LATITUDE,
       CASE WHEN count(DISTINCT LONGITUDE) = 1 THEN any_value(LONGITUDE) END AS LONGITUDE,
       CASE WHEN count(DISTINCT COLLECTION_DATE) = 1 THEN any_value(COLLECTION_DATE) END AS COLLECTION_DATE,
       CASE WHEN count(DISTINCT AGE) = 1 THEN any_value(AGE) END AS AGE,
       CASE WHEN count(DISTINCT REGION_CODE) = 1 THEN any_value(REGION_CODE) END AS REGION_CODE,
       CASE WHEN count(DISTINCT DISTRICT_CODE) = 1 THEN any_value(DISTRICT_CODE) END AS DISTRICT_CODE,
       CASE WHEN count(DISTINCT HF_CODE) = 1 THEN any_value(HF_CODE) END AS HF_CODE,
       CASE WHEN count(DISTINCT SEX) = 1 THEN any_value(SEX) END AS SEX,
       CASE WHEN count(DISTINCT NOTES) = 1 THEN any_value(NOTES) END AS NOTES
FROM copies GROUP BY SAMPLE_ID

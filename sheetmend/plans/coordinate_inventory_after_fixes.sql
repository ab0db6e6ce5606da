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
latest AS (
    SELECT facility, arg_max(latitude, seq) AS lat, arg_max(longitude, seq) AS lon
    FROM coordinate_fixes GROUP BY facility
),
fixed AS (
    SELECT u.SOURCE, u.LINE_NO, u.SAMPLE_ID, u.REGION, u.DISTRICT, u.HF_NAME,
           CASE WHEN l.facility IS NOT NULL THEN CASE WHEN isnan(l.lat) OR isinf(l.lat) THEN NULL ELSE CAST(CAST(l.lat AS VARCHAR) AS DECIMAL(38,4)) END ELSE CASE WHEN isnan(u.LATITUDE) OR isinf(u.LATITUDE) THEN NULL ELSE CAST(CAST(u.LATITUDE AS VARCHAR) AS DECIMAL(38,4)) END END AS LATITUDE,
           CASE WHEN l.facility IS NOT NULL THEN CASE WHEN isnan(l.lon) OR isinf(l.lon) THEN NULL ELSE CAST(CAST(l.lon AS VARCHAR) AS DECIMAL(38,4)) END ELSE CASE WHEN isnan(u.LONGITUDE) OR isinf(u.LONGITUDE) THEN NULL ELSE CAST(CAST(u.LONGITUDE AS VARCHAR) AS DECIMAL(38,4)) END END AS LONGITUDE,
           u.COLLECTION_DATE, u.AGE, u.REGION_CODE, u.DISTRICT_CODE, u.HF_CODE, u.SEX, u.NOTES
    FROM uniq u LEFT JOIN latest l ON u.HF_NAME = l.facility
)
SELECT HF_NAME, LATITUDE, LONGITUDE, count(*) AS len FROM fixed GROUP BY ALL

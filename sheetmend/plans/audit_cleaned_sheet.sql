WITH RECURSIVE merged AS (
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
),
inspected AS (
    SELECT SOURCE, LINE_NO, regexp_replace(CAST(SAMPLE_ID AS VARCHAR), '^([^\s\p{Z}\x{85}]*)[\s\p{Z}\x{85}]+', '\1_') AS SAMPLE_ID,
           regexp_replace(CAST(REGION AS VARCHAR), '^([^\s\p{Z}\x{85}]*)[\s\p{Z}\x{85}]+', '\1_') AS REGION,
           regexp_replace(CAST(DISTRICT AS VARCHAR), '^([^\s\p{Z}\x{85}]*)[\s\p{Z}\x{85}]+', '\1_') AS DISTRICT,
           regexp_replace(CAST(HF_NAME AS VARCHAR), '^([^\s\p{Z}\x{85}]*)[\s\p{Z}\x{85}]+', '\1_') AS HF_NAME,
           regexp_replace(CAST(LATITUDE AS VARCHAR), '^([^\s\p{Z}\x{85}]*)[\s\p{Z}\x{85}]+', '\1_') AS LATITUDE,
           regexp_replace(CAST(LONGITUDE AS VARCHAR), '^([^\s\p{Z}\x{85}]*)[\s\p{Z}\x{85}]+', '\1_') AS LONGITUDE,
           regexp_replace(CAST(COLLECTION_DATE AS VARCHAR), '^([^\s\p{Z}\x{85}]*)[\s\p{Z}\x{85}]+', '\1_') AS COLLECTION_DATE,
           regexp_replace(CAST(AGE AS VARCHAR), '^([^\s\p{Z}\x{85}]*)[\s\p{Z}\x{85}]+', '\1_') AS AGE,
           regexp_replace(CAST(REGION_CODE AS VARCHAR), '^([^\s\p{Z}\x{85}]*)[\s\p{Z}\x{85}]+', '\1_') AS REGION_CODE,
           regexp_replace(CAST(DISTRICT_CODE AS VARCHAR), '^([^\s\p{Z}\x{85}]*)[\s\p{Z}\x{85}]+', '\1_') AS DISTRICT_CODE,
           regexp_replace(CAST(HF_CODE AS VARCHAR), '^([^\s\p{Z}\x{85}]*)[\s\p{Z}\x{85}]+', '\1_') AS HF_CODE,
           regexp_replace(CAST(SEX AS VARCHAR), '^([^\s\p{Z}\x{85}]*)[\s\p{Z}\x{85}]+', '\1_') AS SEX,
           regexp_replace(CAST(NOTES AS VARCHAR), '^([^\s\p{Z}\x{85}]*)[\s\p{Z}\x{85}]+', '\1_') AS NOTES
    FROM fixed
),
rules AS (
    SELECT row_number() OVER (ORDER BY seq) AS k, match_columns, match_values, target_column, new_value
    FROM value_recodes
),
steps AS (
    SELECT 0 AS k, SOURCE, LINE_NO, SAMPLE_ID, REGION, DISTRICT, HF_NAME, LATITUDE, LONGITUDE, COLLECTION_DATE, AGE, REGION_CODE, DISTRICT_CODE, HF_CODE, SEX, NOTES FROM inspected
    UNION ALL
    SELECT s.k + 1, s.SOURCE, s.LINE_NO,
           CASE WHEN r.target_column = 'SAMPLE_ID' AND list_bool_and(list_transform(range(1, len(r.match_columns) + 1), lambda i: map(['SAMPLE_ID', 'REGION', 'DISTRICT', 'HF_NAME', 'LATITUDE', 'LONGITUDE', 'COLLECTION_DATE', 'AGE', 'REGION_CODE', 'DISTRICT_CODE', 'HF_CODE', 'SEX', 'NOTES'], [s.SAMPLE_ID, s.REGION, s.DISTRICT, s.HF_NAME, s.LATITUDE, s.LONGITUDE, s.COLLECTION_DATE, s.AGE, s.REGION_CODE, s.DISTRICT_CODE, s.HF_CODE, s.SEX, s.NOTES])[r.match_columns[i]] IS NOT DISTINCT FROM r.match_values[i])) THEN r.new_value ELSE s.SAMPLE_ID END,
           CASE WHEN r.target_column = 'REGION' AND list_bool_and(list_transform(range(1, len(r.match_columns) + 1), lambda i: map(['SAMPLE_ID', 'REGION', 'DISTRICT', 'HF_NAME', 'LATITUDE', 'LONGITUDE', 'COLLECTION_DATE', 'AGE', 'REGION_CODE', 'DISTRICT_CODE', 'HF_CODE', 'SEX', 'NOTES'], [s.SAMPLE_ID, s.REGION, s.DISTRICT, s.HF_NAME, s.LATITUDE, s.LONGITUDE, s.COLLECTION_DATE, s.AGE, s.REGION_CODE, s.DISTRICT_CODE, s.HF_CODE, s.SEX, s.NOTES])[r.match_columns[i]] IS NOT DISTINCT FROM r.match_values[i])) THEN r.new_value ELSE s.REGION END,
           CASE WHEN r.target_column = 'DISTRICT' AND list_bool_and(list_transform(range(1, len(r.match_columns) + 1), lambda i: map(['SAMPLE_ID', 'REGION', 'DISTRICT', 'HF_NAME', 'LATITUDE', 'LONGITUDE', 'COLLECTION_DATE', 'AGE', 'REGION_CODE', 'DISTRICT_CODE', 'HF_CODE', 'SEX', 'NOTES'], [s.SAMPLE_ID, s.REGION, s.DISTRICT, s.HF_NAME, s.LATITUDE, s.LONGITUDE, s.COLLECTION_DATE, s.AGE, s.REGION_CODE, s.DISTRICT_CODE, s.HF_CODE, s.SEX, s.NOTES])[r.match_columns[i]] IS NOT DISTINCT FROM r.match_values[i])) THEN r.new_value ELSE s.DISTRICT END,
           CASE WHEN r.target_column = 'HF_NAME' AND list_bool_and(list_transform(range(1, len(r.match_columns) + 1), lambda i: map(['SAMPLE_ID', 'REGION', 'DISTRICT', 'HF_NAME', 'LATITUDE', 'LONGITUDE', 'COLLECTION_DATE', 'AGE', 'REGION_CODE', 'DISTRICT_CODE', 'HF_CODE', 'SEX', 'NOTES'], [s.SAMPLE_ID, s.REGION, s.DISTRICT, s.HF_NAME, s.LATITUDE, s.LONGITUDE, s.COLLECTION_DATE, s.AGE, s.REGION_CODE, s.DISTRICT_CODE, s.HF_CODE, s.SEX, s.NOTES])[r.match_columns[i]] IS NOT DISTINCT FROM r.match_values[i])) THEN r.new_value ELSE s.HF_NAME END,
           CASE WHEN r.target_column = 'LATITUDE' AND list_bool_and(list_transform(range(1, len(r.match_columns) + 1), lambda i: map(['SAMPLE_ID', 'REGION', 'DISTRICT', 'HF_NAME', 'LATITUDE', 'LONGITUDE', 'COLLECTION_DATE', 'AGE', 'REGION_CODE', 'DISTRICT_CODE', 'HF_CODE', 'SEX', 'NOTES'], [s.SAMPLE_ID, s.REGION, s.DISTRICT, s.HF_NAME, s.LATITUDE, s.LONGITUDE, s.COLLECTION_DATE, s.AGE, s.REGION_CODE, s.DISTRICT_CODE, s.HF_CODE, s.SEX, s.NOTES])[r.match_columns[i]] IS NOT DISTINCT FROM r.match_values[i])) THEN r.new_value ELSE s.LATITUDE END,
           CASE WHEN r.target_column = 'LONGITUDE' AND list_bool_and(list_transform(range(1, len(r.match_columns) + 1), lambda i: map(['SAMPLE_ID', 'REGION', 'DISTRICT', 'HF_NAME', 'LATITUDE', 'LONGITUDE', 'COLLECTION_DATE', 'AGE', 'REGION_CODE', 'DISTRICT_CODE', 'HF_CODE', 'SEX', 'NOTES'], [s.SAMPLE_ID, s.REGION, s.DISTRICT, s.HF_NAME, s.LATITUDE, s.LONGITUDE, s.COLLECTION_DATE, s.AGE, s.REGION_CODE, s.DISTRICT_CODE, s.HF_CODE, s.SEX, s.NOTES])[r.match_columns[i]] IS NOT DISTINCT FROM r.match_values[i])) THEN r.new_value ELSE s.LONGITUDE END,
           CASE WHEN r.target_column = 'COLLECTION_DATE' AND list_bool_and(list_transform(range(1, len(r.match_columns) + 1), lambda i: map(['SAMPLE_ID', 'REGION', 'DISTRICT', 'HF_NAME', 'LATITUDE', 'LONGITUDE', 'COLLECTION_DATE', 'AGE', 'REGION_CODE', 'DISTRICT_CODE', 'HF_CODE', 'SEX', 'NOTES'], [s.SAMPLE_ID, s.REGION, s.DISTRICT, s.HF_NAME, s.LATITUDE, s.LONGITUDE, s.COLLECTION_DATE, s.AGE, s.REGION_CODE, s.DISTRICT_CODE, s.HF_CODE, s.SEX, s.NOTES])[r.match_columns[i]] IS NOT DISTINCT FROM r.match_values[i])) THEN r.new_value ELSE s.COLLECTION_DATE END,
           CASE WHEN r.target_column = 'AGE' AND list_bool_and(list_transform(range(1, len(r.match_columns) + 1), lambda i: map(['SAMPLE_ID', 'REGION', 'DISTRICT', 'HF_NAME', 'LATITUDE', 'LONGITUDE', 'COLLECTION_DATE', 'AGE', 'REGION_CODE', 'DISTRICT_CODE', 'HF_CODE', 'SEX', 'NOTES'], [s.SAMPLE_ID, s.REGION, s.DISTRICT, s.HF_NAME, s.LATITUDE, s.LONGITUDE, s.COLLECTION_DATE, s.AGE, s.REGION_CODE, s.DISTRICT_CODE, s.HF_CODE, s.SEX, s.NOTES])[r.match_columns[i]] IS NOT DISTINCT FROM r.match_values[i])) THEN r.new_value ELSE s.AGE END,
           CASE WHEN r.target_column = 'REGION_CODE' AND list_bool_and(list_transform(range(1, len(r.match_columns) + 1), lambda i: map(['SAMPLE_ID', 'REGION', 'DISTRICT', 'HF_NAME', 'LATITUDE', 'LONGITUDE', 'COLLECTION_DATE', 'AGE', 'REGION_CODE', 'DISTRICT_CODE', 'HF_CODE', 'SEX', 'NOTES'], [s.SAMPLE_ID, s.REGION, s.DISTRICT, s.HF_NAME, s.LATITUDE, s.LONGITUDE, s.COLLECTION_DATE, s.AGE, s.REGION_CODE, s.DISTRICT_CODE, s.HF_CODE, s.SEX, s.NOTES])[r.match_columns[i]] IS NOT DISTINCT FROM r.match_values[i])) THEN r.new_value ELSE s.REGION_CODE END,
           CASE WHEN r.target_column = 'DISTRICT_CODE' AND list_bool_and(list_transform(range(1, len(r.match_columns) + 1), lambda i: map(['SAMPLE_ID', 'REGION', 'DISTRICT', 'HF_NAME', 'LATITUDE', 'LONGITUDE', 'COLLECTION_DATE', 'AGE', 'REGION_CODE', 'DISTRICT_CODE', 'HF_CODE', 'SEX', 'NOTES'], [s.SAMPLE_ID, s.REGION, s.DISTRICT, s.HF_NAME, s.LATITUDE, s.LONGITUDE, s.COLLECTION_DATE, s.AGE, s.REGION_CODE, s.DISTRICT_CODE, s.HF_CODE, s.SEX, s.NOTES])[r.match_columns[i]] IS NOT DISTINCT FROM r.match_values[i])) THEN r.new_value ELSE s.DISTRICT_CODE END,
           CASE WHEN r.target_column = 'HF_CODE' AND list_bool_and(list_transform(range(1, len(r.match_columns) + 1), lambda i: map(['SAMPLE_ID', 'REGION', 'DISTRICT', 'HF_NAME', 'LATITUDE', 'LONGITUDE', 'COLLECTION_DATE', 'AGE', 'REGION_CODE', 'DISTRICT_CODE', 'HF_CODE', 'SEX', 'NOTES'], [s.SAMPLE_ID, s.REGION, s.DISTRICT, s.HF_NAME, s.LATITUDE, s.LONGITUDE, s.COLLECTION_DATE, s.AGE, s.REGION_CODE, s.DISTRICT_CODE, s.HF_CODE, s.SEX, s.NOTES])[r.match_columns[i]] IS NOT DISTINCT FROM r.match_values[i])) THEN r.new_value ELSE s.HF_CODE END,
           CASE WHEN r.target_column = 'SEX' AND list_bool_and(list_transform(range(1, len(r.match_columns) + 1), lambda i: map(['SAMPLE_ID', 'REGION', 'DISTRICT', 'HF_NAME', 'LATITUDE', 'LONGITUDE', 'COLLECTION_DATE', 'AGE', 'REGION_CODE', 'DISTRICT_CODE', 'HF_CODE', 'SEX', 'NOTES'], [s.SAMPLE_ID, s.REGION, s.DISTRICT, s.HF_NAME, s.LATITUDE, s.LONGITUDE, s.COLLECTION_DATE, s.AGE, s.REGION_CODE, s.DISTRICT_CODE, s.HF_CODE, s.SEX, s.NOTES])[r.match_columns[i]] IS NOT DISTINCT FROM r.match_values[i])) THEN r.new_value ELSE s.SEX END,
           CASE WHEN r.target_column = 'NOTES' AND list_bool_and(list_transform(range(1, len(r.match_columns) + 1), lambda i: map(['SAMPLE_ID', 'REGION', 'DISTRICT', 'HF_NAME', 'LATITUDE', 'LONGITUDE', 'COLLECTION_DATE', 'AGE', 'REGION_CODE', 'DISTRICT_CODE', 'HF_CODE', 'SEX', 'NOTES'], [s.SAMPLE_ID, s.REGION, s.DISTRICT, s.HF_NAME, s.LATITUDE, s.LONGITUDE, s.COLLECTION_DATE, s.AGE, s.REGION_CODE, s.DISTRICT_CODE, s.HF_CODE, s.SEX, s.NOTES])[r.match_columns[i]] IS NOT DISTINCT FROM r.match_values[i])) THEN r.new_value ELSE s.NOTES END
    FROM steps s JOIN rules r ON r.k = s.k + 1
),
cleaned AS (
    SELECT SOURCE, LINE_NO, SAMPLE_ID, REGION, DISTRICT, HF_NAME, LATITUDE, LONGITUDE, COLLECTION_DATE, AGE, REGION_CODE, DISTRICT_CODE, HF_CODE, SEX, NOTES FROM steps
    WHERE k = (SELECT coalesce(max(k), 0) FROM rules)
),
long AS (
    SELECT SOURCE, LINE_NO, coalesce(SAMPLE_ID, '') AS sample, 'Region' AS pairing_type, coalesce(REGION, '') AS "1st_value", coalesce(REGION_CODE, '') AS obs_value FROM cleaned
    UNION ALL
    SELECT SOURCE, LINE_NO, coalesce(SAMPLE_ID, '') AS sample, 'District' AS pairing_type, coalesce(DISTRICT, '') AS "1st_value", coalesce(DISTRICT_CODE, '') AS obs_value FROM cleaned
    UNION ALL
    SELECT SOURCE, LINE_NO, coalesce(SAMPLE_ID, '') AS sample, 'HF_lat' AS pairing_type, coalesce(HF_NAME, '') AS "1st_value", coalesce(LATITUDE, '') AS obs_value FROM cleaned
    UNION ALL
    SELECT SOURCE, LINE_NO, coalesce(SAMPLE_ID, '') AS sample, 'HF_long' AS pairing_type, coalesce(HF_NAME, '') AS "1st_value", coalesce(LONGITUDE, '') AS obs_value FROM cleaned
    UNION ALL
    SELECT SOURCE, LINE_NO, coalesce(SAMPLE_ID, '') AS sample, 'coordinates' AS pairing_type, coalesce(LATITUDE, '') AS "1st_value", coalesce(LONGITUDE, '') AS obs_value FROM cleaned
    UNION ALL
    SELECT SOURCE, LINE_NO, coalesce(SAMPLE_ID, '') AS sample, 'HF_codes' AS pairing_type, coalesce(HF_CODE, '') AS "1st_value", coalesce(HF_NAME, '') AS obs_value FROM cleaned
),
expected AS (
    SELECT pairing_type, "1st_value", arg_min(obs_value, {'s': SOURCE, 'l': LINE_NO}) AS exp_value
    FROM long GROUP BY ALL
)
SELECT l.SOURCE, l.LINE_NO, l.sample, l.pairing_type, l."1st_value", l.obs_value, e.exp_value
FROM long l JOIN expected e USING (pairing_type, "1st_value")
WHERE l.obs_value <> e.exp_value

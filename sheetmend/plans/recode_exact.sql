WITH RECURSIVE sheet AS (
    SELECT line_no AS LINE_NO, regexp_replace(CAST(SAMPLE_ID AS VARCHAR), '^([^\s\p{Z}\x{85}]*)[\s\p{Z}\x{85}]+', '\1_') AS SAMPLE_ID, regexp_replace(CAST(Region AS VARCHAR), '^([^\s\p{Z}\x{85}]*)[\s\p{Z}\x{85}]+', '\1_') AS REGION, regexp_replace(CAST(Region_code AS VARCHAR), '^([^\s\p{Z}\x{85}]*)[\s\p{Z}\x{85}]+', '\1_') AS REGION_CODE, regexp_replace(CAST(District AS VARCHAR), '^([^\s\p{Z}\x{85}]*)[\s\p{Z}\x{85}]+', '\1_') AS DISTRICT, regexp_replace(CAST(District_code AS VARCHAR), '^([^\s\p{Z}\x{85}]*)[\s\p{Z}\x{85}]+', '\1_') AS DISTRICT_CODE, regexp_replace(CAST(HF_name AS VARCHAR), '^([^\s\p{Z}\x{85}]*)[\s\p{Z}\x{85}]+', '\1_') AS HF_NAME, regexp_replace(CAST(HF_code AS VARCHAR), '^([^\s\p{Z}\x{85}]*)[\s\p{Z}\x{85}]+', '\1_') AS HF_CODE, regexp_replace(CASE WHEN isnan(latitude) THEN 'NaN' ELSE CAST(latitude AS VARCHAR) END, '^([^\s\p{Z}\x{85}]*)[\s\p{Z}\x{85}]+', '\1_') AS LATITUDE, regexp_replace(CASE WHEN isnan(longitude) THEN 'NaN' ELSE CAST(longitude AS VARCHAR) END, '^([^\s\p{Z}\x{85}]*)[\s\p{Z}\x{85}]+', '\1_') AS LONGITUDE, regexp_replace(CAST(Age AS VARCHAR), '^([^\s\p{Z}\x{85}]*)[\s\p{Z}\x{85}]+', '\1_') AS AGE, regexp_replace(CAST(Sex AS VARCHAR), '^([^\s\p{Z}\x{85}]*)[\s\p{Z}\x{85}]+', '\1_') AS SEX, regexp_replace(CAST(Collection_Date AS VARCHAR), '^([^\s\p{Z}\x{85}]*)[\s\p{Z}\x{85}]+', '\1_') AS COLLECTION_DATE, regexp_replace(CAST(Comments AS VARCHAR), '^([^\s\p{Z}\x{85}]*)[\s\p{Z}\x{85}]+', '\1_') AS COMMENTS
    FROM sheet_2023
),
rules AS (
    SELECT row_number() OVER (ORDER BY seq) AS k, match_columns, match_values, target_column, new_value
    FROM value_recodes
),
steps AS (
    SELECT 0 AS k, LINE_NO, SAMPLE_ID, REGION, REGION_CODE, DISTRICT, DISTRICT_CODE, HF_NAME, HF_CODE, LATITUDE, LONGITUDE, AGE, SEX, COLLECTION_DATE, COMMENTS FROM sheet
    UNION ALL
    SELECT s.k + 1, s.LINE_NO,
           CASE WHEN r.target_column = 'SAMPLE_ID' AND coalesce(list_bool_and(list_transform(range(1, len(r.match_columns) + 1), lambda i: map(['SAMPLE_ID', 'REGION', 'REGION_CODE', 'DISTRICT', 'DISTRICT_CODE', 'HF_NAME', 'HF_CODE', 'LATITUDE', 'LONGITUDE', 'AGE', 'SEX', 'COLLECTION_DATE', 'COMMENTS'], [s.SAMPLE_ID, s.REGION, s.REGION_CODE, s.DISTRICT, s.DISTRICT_CODE, s.HF_NAME, s.HF_CODE, s.LATITUDE, s.LONGITUDE, s.AGE, s.SEX, s.COLLECTION_DATE, s.COMMENTS])[r.match_columns[i]] IS NOT DISTINCT FROM r.match_values[i])), false) THEN r.new_value ELSE s.SAMPLE_ID END,
           CASE WHEN r.target_column = 'REGION' AND coalesce(list_bool_and(list_transform(range(1, len(r.match_columns) + 1), lambda i: map(['SAMPLE_ID', 'REGION', 'REGION_CODE', 'DISTRICT', 'DISTRICT_CODE', 'HF_NAME', 'HF_CODE', 'LATITUDE', 'LONGITUDE', 'AGE', 'SEX', 'COLLECTION_DATE', 'COMMENTS'], [s.SAMPLE_ID, s.REGION, s.REGION_CODE, s.DISTRICT, s.DISTRICT_CODE, s.HF_NAME, s.HF_CODE, s.LATITUDE, s.LONGITUDE, s.AGE, s.SEX, s.COLLECTION_DATE, s.COMMENTS])[r.match_columns[i]] IS NOT DISTINCT FROM r.match_values[i])), false) THEN r.new_value ELSE s.REGION END,
           CASE WHEN r.target_column = 'REGION_CODE' AND coalesce(list_bool_and(list_transform(range(1, len(r.match_columns) + 1), lambda i: map(['SAMPLE_ID', 'REGION', 'REGION_CODE', 'DISTRICT', 'DISTRICT_CODE', 'HF_NAME', 'HF_CODE', 'LATITUDE', 'LONGITUDE', 'AGE', 'SEX', 'COLLECTION_DATE', 'COMMENTS'], [s.SAMPLE_ID, s.REGION, s.REGION_CODE, s.DISTRICT, s.DISTRICT_CODE, s.HF_NAME, s.HF_CODE, s.LATITUDE, s.LONGITUDE, s.AGE, s.SEX, s.COLLECTION_DATE, s.COMMENTS])[r.match_columns[i]] IS NOT DISTINCT FROM r.match_values[i])), false) THEN r.new_value ELSE s.REGION_CODE END,
           CASE WHEN r.target_column = 'DISTRICT' AND coalesce(list_bool_and(list_transform(range(1, len(r.match_columns) + 1), lambda i: map(['SAMPLE_ID', 'REGION', 'REGION_CODE', 'DISTRICT', 'DISTRICT_CODE', 'HF_NAME', 'HF_CODE', 'LATITUDE', 'LONGITUDE', 'AGE', 'SEX', 'COLLECTION_DATE', 'COMMENTS'], [s.SAMPLE_ID, s.REGION, s.REGION_CODE, s.DISTRICT, s.DISTRICT_CODE, s.HF_NAME, s.HF_CODE, s.LATITUDE, s.LONGITUDE, s.AGE, s.SEX, s.COLLECTION_DATE, s.COMMENTS])[r.match_columns[i]] IS NOT DISTINCT FROM r.match_values[i])), false) THEN r.new_value ELSE s.DISTRICT END,
           CASE WHEN r.target_column = 'DISTRICT_CODE' AND coalesce(list_bool_and(list_transform(range(1, len(r.match_columns) + 1), lambda i: map(['SAMPLE_ID', 'REGION', 'REGION_CODE', 'DISTRICT', 'DISTRICT_CODE', 'HF_NAME', 'HF_CODE', 'LATITUDE', 'LONGITUDE', 'AGE', 'SEX', 'COLLECTION_DATE', 'COMMENTS'], [s.SAMPLE_ID, s.REGION, s.REGION_CODE, s.DISTRICT, s.DISTRICT_CODE, s.HF_NAME, s.HF_CODE, s.LATITUDE, s.LONGITUDE, s.AGE, s.SEX, s.COLLECTION_DATE, s.COMMENTS])[r.match_columns[i]] IS NOT DISTINCT FROM r.match_values[i])), false) THEN r.new_value ELSE s.DISTRICT_CODE END,
           CASE WHEN r.target_column = 'HF_NAME' AND coalesce(list_bool_and(list_transform(range(1, len(r.match_columns) + 1), lambda i: map(['SAMPLE_ID', 'REGION', 'REGION_CODE', 'DISTRICT', 'DISTRICT_CODE', 'HF_NAME', 'HF_CODE', 'LATITUDE', 'LONGITUDE', 'AGE', 'SEX', 'COLLECTION_DATE', 'COMMENTS'], [s.SAMPLE_ID, s.REGION, s.REGION_CODE, s.DISTRICT, s.DISTRICT_CODE, s.HF_NAME, s.HF_CODE, s.LATITUDE, s.LONGITUDE, s.AGE, s.SEX, s.COLLECTION_DATE, s.COMMENTS])[r.match_columns[i]] IS NOT DISTINCT FROM r.match_values[i])), false) THEN r.new_value ELSE s.HF_NAME END,
           CASE WHEN r.target_column = 'HF_CODE' AND coalesce(list_bool_and(list_transform(range(1, len(r.match_columns) + 1), lambda i: map(['SAMPLE_ID', 'REGION', 'REGION_CODE', 'DISTRICT', 'DISTRICT_CODE', 'HF_NAME', 'HF_CODE', 'LATITUDE', 'LONGITUDE', 'AGE', 'SEX', 'COLLECTION_DATE', 'COMMENTS'], [s.SAMPLE_ID, s.REGION, s.REGION_CODE, s.DISTRICT, s.DISTRICT_CODE, s.HF_NAME, s.HF_CODE, s.LATITUDE, s.LONGITUDE, s.AGE, s.SEX, s.COLLECTION_DATE, s.COMMENTS])[r.match_columns[i]] IS NOT DISTINCT FROM r.match_values[i])), false) THEN r.new_value ELSE s.HF_CODE END,
           CASE WHEN r.target_column = 'LATITUDE' AND coalesce(list_bool_and(list_transform(range(1, len(r.match_columns) + 1), lambda i: map(['SAMPLE_ID', 'REGION', 'REGION_CODE', 'DISTRICT', 'DISTRICT_CODE', 'HF_NAME', 'HF_CODE', 'LATITUDE', 'LONGITUDE', 'AGE', 'SEX', 'COLLECTION_DATE', 'COMMENTS'], [s.SAMPLE_ID, s.REGION, s.REGION_CODE, s.DISTRICT, s.DISTRICT_CODE, s.HF_NAME, s.HF_CODE, s.LATITUDE, s.LONGITUDE, s.AGE, s.SEX, s.COLLECTION_DATE, s.COMMENTS])[r.match_columns[i]] IS NOT DISTINCT FROM r.match_values[i])), false) THEN r.new_value ELSE s.LATITUDE END,
           CASE WHEN r.target_column = 'LONGITUDE' AND coalesce(list_bool_and(list_transform(range(1, len(r.match_columns) + 1), lambda i: map(['SAMPLE_ID', 'REGION', 'REGION_CODE', 'DISTRICT', 'DISTRICT_CODE', 'HF_NAME', 'HF_CODE', 'LATITUDE', 'LONGITUDE', 'AGE', 'SEX', 'COLLECTION_DATE', 'COMMENTS'], [s.SAMPLE_ID, s.REGION, s.REGION_CODE, s.DISTRICT, s.DISTRICT_CODE, s.HF_NAME, s.HF_CODE, s.LATITUDE, s.LONGITUDE, s.AGE, s.SEX, s.COLLECTION_DATE, s.COMMENTS])[r.match_columns[i]] IS NOT DISTINCT FROM r.match_values[i])), false) THEN r.new_value ELSE s.LONGITUDE END,
           CASE WHEN r.target_column = 'AGE' AND coalesce(list_bool_and(list_transform(range(1, len(r.match_columns) + 1), lambda i: map(['SAMPLE_ID', 'REGION', 'REGION_CODE', 'DISTRICT', 'DISTRICT_CODE', 'HF_NAME', 'HF_CODE', 'LATITUDE', 'LONGITUDE', 'AGE', 'SEX', 'COLLECTION_DATE', 'COMMENTS'], [s.SAMPLE_ID, s.REGION, s.REGION_CODE, s.DISTRICT, s.DISTRICT_CODE, s.HF_NAME, s.HF_CODE, s.LATITUDE, s.LONGITUDE, s.AGE, s.SEX, s.COLLECTION_DATE, s.COMMENTS])[r.match_columns[i]] IS NOT DISTINCT FROM r.match_values[i])), false) THEN r.new_value ELSE s.AGE END,
           CASE WHEN r.target_column = 'SEX' AND coalesce(list_bool_and(list_transform(range(1, len(r.match_columns) + 1), lambda i: map(['SAMPLE_ID', 'REGION', 'REGION_CODE', 'DISTRICT', 'DISTRICT_CODE', 'HF_NAME', 'HF_CODE', 'LATITUDE', 'LONGITUDE', 'AGE', 'SEX', 'COLLECTION_DATE', 'COMMENTS'], [s.SAMPLE_ID, s.REGION, s.REGION_CODE, s.DISTRICT, s.DISTRICT_CODE, s.HF_NAME, s.HF_CODE, s.LATITUDE, s.LONGITUDE, s.AGE, s.SEX, s.COLLECTION_DATE, s.COMMENTS])[r.match_columns[i]] IS NOT DISTINCT FROM r.match_values[i])), false) THEN r.new_value ELSE s.SEX END,
           CASE WHEN r.target_column = 'COLLECTION_DATE' AND coalesce(list_bool_and(list_transform(range(1, len(r.match_columns) + 1), lambda i: map(['SAMPLE_ID', 'REGION', 'REGION_CODE', 'DISTRICT', 'DISTRICT_CODE', 'HF_NAME', 'HF_CODE', 'LATITUDE', 'LONGITUDE', 'AGE', 'SEX', 'COLLECTION_DATE', 'COMMENTS'], [s.SAMPLE_ID, s.REGION, s.REGION_CODE, s.DISTRICT, s.DISTRICT_CODE, s.HF_NAME, s.HF_CODE, s.LATITUDE, s.LONGITUDE, s.AGE, s.SEX, s.COLLECTION_DATE, s.COMMENTS])[r.match_columns[i]] IS NOT DISTINCT FROM r.match_values[i])), false) THEN r.new_value ELSE s.COLLECTION_DATE END,
           CASE WHEN r.target_column = 'COMMENTS' AND coalesce(list_bool_and(list_transform(range(1, len(r.match_columns) + 1), lambda i: map(['SAMPLE_ID', 'REGION', 'REGION_CODE', 'DISTRICT', 'DISTRICT_CODE', 'HF_NAME', 'HF_CODE', 'LATITUDE', 'LONGITUDE', 'AGE', 'SEX', 'COLLECTION_DATE', 'COMMENTS'], [s.SAMPLE_ID, s.REGION, s.REGION_CODE, s.DISTRICT, s.DISTRICT_CODE, s.HF_NAME, s.HF_CODE, s.LATITUDE, s.LONGITUDE, s.AGE, s.SEX, s.COLLECTION_DATE, s.COMMENTS])[r.match_columns[i]] IS NOT DISTINCT FROM r.match_values[i])), false) THEN r.new_value ELSE s.COMMENTS END
    FROM steps s JOIN rules r ON r.k = s.k + 1
)
SELECT LINE_NO, REGION, DISTRICT, HF_NAME, SEX FROM steps
WHERE k = (SELECT coalesce(max(k), 0) FROM rules)

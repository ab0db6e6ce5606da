WITH profile AS (
    SELECT row_number() OVER (ORDER BY HF_CODE ASC NULLS FIRST, HF_NAME ASC NULLS FIRST) - 1 AS "index", HF_CODE, HF_NAME, len
    FROM (SELECT HF_code AS HF_CODE, HF_name AS HF_NAME, count(*) AS len FROM sheet_2023 GROUP BY ALL)
)
SELECT "index", HF_CODE, HF_NAME, len FROM (SELECT *, count(*) OVER (PARTITION BY HF_CODE) AS k FROM profile) WHERE k > 1

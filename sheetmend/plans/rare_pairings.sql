WITH pairs AS (
    SELECT 'Region' AS first_header, coalesce(CAST(Region AS VARCHAR), '') AS first_value, 'Region_code' AS second_header, coalesce(CAST(Region_code AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'Region' AS first_header, coalesce(CAST(Region AS VARCHAR), '') AS first_value, 'District' AS second_header, coalesce(CAST(District AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'Region' AS first_header, coalesce(CAST(Region AS VARCHAR), '') AS first_value, 'District_code' AS second_header, coalesce(CAST(District_code AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'Region' AS first_header, coalesce(CAST(Region AS VARCHAR), '') AS first_value, 'HF_name' AS second_header, coalesce(CAST(HF_name AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'Region' AS first_header, coalesce(CAST(Region AS VARCHAR), '') AS first_value, 'HF_code' AS second_header, coalesce(CAST(HF_code AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'Region_code' AS first_header, coalesce(CAST(Region_code AS VARCHAR), '') AS first_value, 'Region' AS second_header, coalesce(CAST(Region AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'Region_code' AS first_header, coalesce(CAST(Region_code AS VARCHAR), '') AS first_value, 'District' AS second_header, coalesce(CAST(District AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'Region_code' AS first_header, coalesce(CAST(Region_code AS VARCHAR), '') AS first_value, 'District_code' AS second_header, coalesce(CAST(District_code AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'Region_code' AS first_header, coalesce(CAST(Region_code AS VARCHAR), '') AS first_value, 'HF_name' AS second_header, coalesce(CAST(HF_name AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'Region_code' AS first_header, coalesce(CAST(Region_code AS VARCHAR), '') AS first_value, 'HF_code' AS second_header, coalesce(CAST(HF_code AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'District' AS first_header, coalesce(CAST(District AS VARCHAR), '') AS first_value, 'Region' AS second_header, coalesce(CAST(Region AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'District' AS first_header, coalesce(CAST(District AS VARCHAR), '') AS first_value, 'Region_code' AS second_header, coalesce(CAST(Region_code AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'District' AS first_header, coalesce(CAST(District AS VARCHAR), '') AS first_value, 'District_code' AS second_header, coalesce(CAST(District_code AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'District' AS first_header, coalesce(CAST(District AS VARCHAR), '') AS first_value, 'HF_name' AS second_header, coalesce(CAST(HF_name AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'District' AS first_header, coalesce(CAST(District AS VARCHAR), '') AS first_value, 'HF_code' AS second_header, coalesce(CAST(HF_code AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'District_code' AS first_header, coalesce(CAST(District_code AS VARCHAR), '') AS first_value, 'Region' AS second_header, coalesce(CAST(Region AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'District_code' AS first_header, coalesce(CAST(District_code AS VARCHAR), '') AS first_value, 'Region_code' AS second_header, coalesce(CAST(Region_code AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'District_code' AS first_header, coalesce(CAST(District_code AS VARCHAR), '') AS first_value, 'District' AS second_header, coalesce(CAST(District AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'District_code' AS first_header, coalesce(CAST(District_code AS VARCHAR), '') AS first_value, 'HF_name' AS second_header, coalesce(CAST(HF_name AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'District_code' AS first_header, coalesce(CAST(District_code AS VARCHAR), '') AS first_value, 'HF_code' AS second_header, coalesce(CAST(HF_code AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'HF_name' AS first_header, coalesce(CAST(HF_name AS VARCHAR), '') AS first_value, 'Region' AS second_header, coalesce(CAST(Region AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'HF_name' AS first_header, coalesce(CAST(HF_name AS VARCHAR), '') AS first_value, 'Region_code' AS second_header, coalesce(CAST(Region_code AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'HF_name' AS first_header, coalesce(CAST(HF_name AS VARCHAR), '') AS first_value, 'District' AS second_header, coalesce(CAST(District AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'HF_name' AS first_header, coalesce(CAST(HF_name AS VARCHAR), '') AS first_value, 'District_code' AS second_header, coalesce(CAST(District_code AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'HF_name' AS first_header, coalesce(CAST(HF_name AS VARCHAR), '') AS first_value, 'HF_code' AS second_header, coalesce(CAST(HF_code AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'HF_code' AS first_header, coalesce(CAST(HF_code AS VARCHAR), '') AS first_value, 'Region' AS second_header, coalesce(CAST(Region AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'HF_code' AS first_header, coalesce(CAST(HF_code AS VARCHAR), '') AS first_value, 'Region_code' AS second_header, coalesce(CAST(Region_code AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'HF_code' AS first_header, coalesce(CAST(HF_code AS VARCHAR), '') AS first_value, 'District' AS second_header, coalesce(CAST(District AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'HF_code' AS first_header, coalesce(CAST(HF_code AS VARCHAR), '') AS first_value, 'District_code' AS second_header, coalesce(CAST(District_code AS VARCHAR), '') AS second_value FROM sheet_2023
    UNION ALL
    SELECT 'HF_code' AS first_header, coalesce(CAST(HF_code AS VARCHAR), '') AS first_value, 'HF_name' AS second_header, coalesce(CAST(HF_name AS VARCHAR), '') AS second_value FROM sheet_2023
),
counts AS (
    SELECT first_header, first_value, second_header, second_value, CAST(count(*) AS BIGINT) AS count FROM pairs GROUP BY ALL
),
groups AS (
    SELECT first_header, first_value, second_header, count(*) AS partners, sum(count) AS total
    FROM counts GROUP BY ALL HAVING count(*) > 1 AND count(*) < 10
)
SELECT c.first_header, c.first_value, c.second_header, c.second_value, c.count, c.count / g.total AS frac
FROM counts c JOIN groups g USING (first_header, first_value, second_header)
WHERE c.count / g.total < 0.2 AND c.count < 30

WITH numbered AS (SELECT row_number() OVER () AS id, * EXCLUDE (line_no) FROM audit_sheet),
cells AS (SELECT * FROM numbered UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (id))))),
texts AS (SELECT id, name, coalesce(value, '') AS value FROM cells),
names AS (
    SELECT column_name AS name FROM (DESCRIBE audit_sheet) WHERE column_name <> 'line_no'
),
pairs AS (
    SELECT a.name AS determinant, b.name AS dependent, a.value AS x, b.value AS y, count(*) AS n
    FROM texts a JOIN texts b ON a.id = b.id AND a.name <> b.name
    GROUP BY ALL
),
per_value AS (
    SELECT determinant, dependent, x, sum(n) AS n, max(n) AS usual, count(*) AS partners
    FROM pairs GROUP BY ALL HAVING sum(n) > 1
),
found AS (
    SELECT determinant, dependent, count(*) AS n_values, count_if(partners > 1) AS broken, sum(n) AS n,
           sum(n - usual) AS exceptions
    FROM per_value GROUP BY ALL
)
SELECT a.name AS determinant, b.name AS dependent, CAST(coalesce(n_values, 0) AS BIGINT) AS "values",
       CAST(coalesce(broken, 0) AS BIGINT) AS broken_values, CAST(coalesce(n, 0) AS BIGINT) AS "rows",
       CAST(coalesce(exceptions, 0) AS BIGINT) AS exceptions, (n - exceptions) / n AS agreement
FROM names a JOIN names b ON a.name <> b.name
LEFT JOIN found f ON f.determinant = a.name AND f.dependent = b.name

WITH firsts AS (SELECT Sample_ID, min(line_no) AS first_line_no FROM audit_sheet GROUP BY Sample_ID)
SELECT a.line_no, a.Sample_ID, f.first_line_no
FROM audit_sheet a JOIN firsts f USING (Sample_ID)
WHERE a.line_no > f.first_line_no

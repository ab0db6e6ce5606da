SELECT a.* FROM audit_sheet a
WHERE EXISTS (SELECT 1 FROM audit_sheet b WHERE b.Sample_ID = a.Sample_ID AND b.line_no < a.line_no)

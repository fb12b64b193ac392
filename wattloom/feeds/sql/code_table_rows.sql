SELECT 'areas' AS table_name, code, meaning, name, tz
FROM areas
UNION ALL
SELECT list_name, code, meaning, NULL, NULL
FROM first_code_entries
WHERE list_name IN ('psr_type', 'doc_status', 'business_type', 'document_type', 'process_type')

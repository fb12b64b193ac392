-- The first meaning of each code in each list.
SELECT list_name, code, meaning
FROM code_lists
WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY list_name, code ORDER BY entry_id) = 1

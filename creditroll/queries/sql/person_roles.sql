SELECT DISTINCT page_id, role, lower(name) AS person
FROM unpack_records

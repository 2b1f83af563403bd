-- The report's rows: the fixed fields of live, classified records with a person and an attribute.
SELECT DISTINCT c.name AS country, r.code, r.creation_date, r.status
FROM case_records r
JOIN classifications c ON c.source = r.source AND c.id = r.classification_id
WHERE r.source = :source
  AND r.active = 1
  AND r.id IN (SELECT DISTINCT record_id FROM record_persons WHERE source = :source)
  AND r.id IN (
      SELECT DISTINCT record_id FROM record_attributes WHERE source = :source AND active = 1
  )

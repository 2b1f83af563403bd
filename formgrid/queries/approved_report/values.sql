-- The values: whatever was filled in under a listed code, so a later blank erases nothing.
WITH attributes AS (
    -- Joining on a span of seq too spreads a record that is written to all the time.
    SELECT record_id, seq DIV 65536 AS span, seq, name AS variable, value
    FROM record_attributes
    WHERE active = 1 AND group_name IS NOT NULL AND name IS NOT NULL
),
reported AS (
    SELECT s.record_id, s.span, r.code, r.status
    FROM case_records r
    -- Spark would copy an IN on the id to the attributes, and shuffle them for it twice more.
    SEMI JOIN (SELECT DISTINCT record_id FROM record_persons) p ON p.record_id = r.id
    JOIN (SELECT DISTINCT record_id, span FROM attributes) s ON s.record_id = r.id
    WHERE r.active = 1 AND r.creation_date IS NOT NULL AND r.status IS NOT NULL
      AND r.classification_id IN (SELECT id FROM classifications WHERE name IS NOT NULL)
)
SELECT code, variable, seq, value
FROM reported
JOIN attributes USING (record_id, span)
WHERE value <> '' AND code IN (SELECT DISTINCT code FROM reported WHERE status = :status)

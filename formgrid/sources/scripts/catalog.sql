-- The report's columns: each group and variable in use on a record that can be reported.
WITH in_use AS (
    SELECT DISTINCT record_id, group_name, name
    FROM record_attributes
    WHERE source = :source AND active = 1
),
eligible AS (
    SELECT r.id
    FROM case_records r
    WHERE r.source = :source
      AND r.active = 1
      AND r.classification_id IN (SELECT id FROM classifications WHERE source = :source)
      AND r.id IN (SELECT DISTINCT record_id FROM record_persons WHERE source = :source)
)
SELECT row_number() OVER (ORDER BY group_name, name) AS column_no,
       group_name, name AS variable, left(name, 100) AS alias
FROM in_use
WHERE record_id IN (SELECT id FROM eligible)
GROUP BY group_name, name

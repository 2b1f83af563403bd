-- The report's values: each live attribute, once per person of its record and per report row with
-- its code. Both fan-outs are counted per record and applied last, so no copy is shuffled.
WITH attributes AS (
    -- Joining on a span of seq too spreads a record that is written to all the time.
    SELECT record_id, seq DIV 65536 AS span, seq, group_name, name, value
    FROM record_attributes
    WHERE source = :source AND active = 1
),
spans AS (
    SELECT DISTINCT record_id, span FROM attributes
),
holders AS (
    SELECT record_id, count(*) AS n_persons
    FROM record_persons
    WHERE source = :source
    GROUP BY record_id
),
countries AS (
    SELECT id, min(name) AS country FROM classifications WHERE source = :source GROUP BY id
),
reported AS (
    -- Likewise, the rows of a much shared code are counted in pieces.
    SELECT h.record_id, s.span, h.n_persons, r.code,
           struct(c.country, r.creation_date, r.status) AS fixed,
           pmod(hash(c.country, r.creation_date, r.status), 1024) AS piece
    FROM case_records r
    JOIN countries c ON c.id = r.classification_id
    JOIN holders h ON h.record_id = r.id
    JOIN spans s ON s.record_id = r.id
    WHERE r.source = :source AND r.active = 1 AND r.code IS NOT NULL
),
code_rows AS (
    SELECT code, piece, sum(count(DISTINCT fixed)) OVER (PARTITION BY code) AS n_rows
    FROM reported
    GROUP BY code, piece
)
SELECT code, group_name, name AS variable, seq, value
FROM reported
JOIN code_rows USING (code, piece)
JOIN attributes USING (record_id, span)
-- The copies are made in blocks, so that no array grows with their number.
LATERAL VIEW explode(sequence(0, n_persons * n_rows - 1, 65536)) AS n_made
LATERAL VIEW explode(sequence(1, least(n_persons * n_rows - n_made, 65536))) AS copy_no

-- Every result record decoded by JSON's own escaping; a quoted value is one JSON string whose
-- content is the object.
WITH m AS (SELECT "partition", "offset", CASE WHEN starts_with(decode(value), '"') THEN CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'VARCHAR' THEN json_extract_string(decode(value), '$') END ELSE decode(value) END AS s FROM result_messages),
     j0 AS (SELECT * REPLACE (CASE WHEN json_valid(s) THEN s END AS s) FROM m),
     j AS (SELECT *, coalesce(json_type(s) = 'OBJECT', false) AS ok FROM j0)
SELECT "partition", "offset", CASE WHEN ok AND json_type(s, '$.athlete_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(s, '$.athlete_id') AS INTEGER) END AS athlete_id,
       CASE WHEN ok AND json_type(s, '$.sport') = 'VARCHAR' THEN json_extract_string(s, '$.sport') END AS sport,
       CASE WHEN ok AND json_type(s, '$.medal') = 'VARCHAR' THEN json_extract_string(s, '$.medal') END AS medal
FROM j

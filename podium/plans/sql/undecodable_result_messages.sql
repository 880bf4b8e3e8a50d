-- Result records whose decoded athlete_id is NULL, with their raw key and value as text.
WITH m AS (SELECT "partition", "offset", decode(key) AS key, decode(value) AS value, "timestamp", regexp_replace(regexp_replace(replace(decode(value), '\', ''), '^"', ''), '"$', '') AS s FROM result_messages),
     j0 AS (SELECT * REPLACE (CASE WHEN json_valid(s) THEN s END AS s) FROM m),
     j AS (SELECT *, coalesce(json_type(s) = 'OBJECT', false) AS ok FROM j0),
     e AS (SELECT "partition", "offset", key, value, "timestamp", CASE WHEN ok AND json_type(s, '$.athlete_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(s, '$.athlete_id') AS INTEGER) END AS athlete_id,
       CASE WHEN ok AND json_type(s, '$.sport') = 'VARCHAR' THEN json_extract_string(s, '$.sport') END AS sport,
       CASE WHEN ok AND json_type(s, '$.medal') = 'VARCHAR' THEN json_extract_string(s, '$.medal') END AS medal FROM j)
SELECT "partition", "offset", key, value, timezone('UTC', "timestamp") AS "timestamp" FROM e WHERE athlete_id IS NULL

-- Decoded events paired with every validated bio row of the same athlete_id.
WITH m AS (SELECT "partition", "offset", regexp_replace(regexp_replace(replace(decode(value), '\', ''), '^"', ''), '"$', '') AS s FROM result_messages),
     j0 AS (SELECT * REPLACE (CASE WHEN json_valid(s) THEN s END AS s) FROM m),
     j AS (SELECT *, coalesce(json_type(s) = 'OBJECT', false) AS ok FROM j0),
     e AS (SELECT "partition", "offset", CASE WHEN ok AND json_type(s, '$.athlete_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(s, '$.athlete_id') AS INTEGER) END AS athlete_id,
       CASE WHEN ok AND json_type(s, '$.sport') = 'VARCHAR' THEN json_extract_string(s, '$.sport') END AS sport,
       CASE WHEN ok AND json_type(s, '$.medal') = 'VARCHAR' THEN json_extract_string(s, '$.medal') END AS medal FROM j),
     v AS (SELECT * FROM (SELECT athlete_id, name, sex, born, CASE WHEN regexp_full_match(height, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?\s*') THEN TRY_CAST(regexp_extract(height, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE) WHEN regexp_full_match(height, '\s*[+-]?(?i:nan)\s*') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(height, '\s*-(?i:infinity)\s*') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_full_match(height, '\s*\+?(?i:infinity)\s*') THEN CAST('Infinity' AS DOUBLE) END AS height, CASE WHEN regexp_full_match(weight, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?\s*') THEN TRY_CAST(regexp_extract(weight, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE) WHEN regexp_full_match(weight, '\s*[+-]?(?i:nan)\s*') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(weight, '\s*-(?i:infinity)\s*') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_full_match(weight, '\s*\+?(?i:infinity)\s*') THEN CAST('Infinity' AS DOUBLE) END AS weight, country, country_noc, description, special_notes FROM athlete_bio) WHERE height IS NOT NULL AND weight IS NOT NULL)
SELECT CAST(e.athlete_id AS BIGINT) AS athlete_id, e.sport, e.medal, v.name, v.sex, v.born, v.height, v.weight,
       v.country, v.country_noc, v.description, v.special_notes
FROM e JOIN v ON v.athlete_id = e.athlete_id

-- Final snapshot of the running means, without the computation time, where every decoded event
-- meets its athlete's latest records that stood on the event's day: those of the last day of
-- changes up to then, or the original ones.
WITH m AS (SELECT "partition", "offset", "timestamp", regexp_replace(regexp_replace(replace(decode(value), '\', ''), '^"', ''), '"$', '') AS s FROM result_messages),
     j0 AS (SELECT * REPLACE (CASE WHEN json_valid(s) THEN s END AS s) FROM m),
     j AS (SELECT *, coalesce(json_type(s) = 'OBJECT', false) AS ok FROM j0),
     e0 AS (SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, CASE WHEN ok AND json_type(s, '$.athlete_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(s, '$.athlete_id') AS INTEGER) END AS athlete_id,
       CASE WHEN ok AND json_type(s, '$.sport') = 'VARCHAR' THEN json_extract_string(s, '$.sport') END AS sport,
       CASE WHEN ok AND json_type(s, '$.medal') = 'VARCHAR' THEN json_extract_string(s, '$.medal') END AS medal FROM j),
     e AS (SELECT *, (SELECT max(changed_on) FROM athlete_bio_changes c WHERE c.athlete_id = e0.athlete_id AND c.changed_on <= e0.day) AS since FROM e0),
     b AS (SELECT *, CAST(NULL AS DATE) AS since FROM athlete_bio UNION ALL BY NAME SELECT * EXCLUDE (changed_on), changed_on AS since FROM athlete_bio_changes),
     v AS (SELECT * FROM (SELECT since, athlete_id, name, sex, born, CASE WHEN regexp_full_match(height, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?\s*') THEN TRY_CAST(regexp_extract(height, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE) WHEN regexp_full_match(height, '\s*[+-]?(?i:nan)\s*') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(height, '\s*-(?i:infinity)\s*') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_full_match(height, '\s*\+?(?i:infinity)\s*') THEN CAST('Infinity' AS DOUBLE) END AS height, CASE WHEN regexp_full_match(weight, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?\s*') THEN TRY_CAST(regexp_extract(weight, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE) WHEN regexp_full_match(weight, '\s*[+-]?(?i:nan)\s*') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(weight, '\s*-(?i:infinity)\s*') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_full_match(weight, '\s*\+?(?i:infinity)\s*') THEN CAST('Infinity' AS DOUBLE) END AS weight, country, country_noc, description, special_notes FROM b) WHERE height IS NOT NULL AND weight IS NOT NULL)
SELECT e.sport, e.medal, v.sex, v.country_noc, avg(v.height) AS avg_height, avg(v.weight) AS avg_weight
FROM e JOIN v ON v.athlete_id = e.athlete_id AND v.since IS NOT DISTINCT FROM e.since
GROUP BY e.sport, e.medal, v.sex, v.country_noc

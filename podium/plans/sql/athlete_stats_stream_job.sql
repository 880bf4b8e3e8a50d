-- Final snapshot of the job that publishes the results and streams them back, without the
-- computation time: the published values decoded by the strip rule, joined and averaged.
WITH p AS (SELECT CAST(result_id AS VARCHAR) AS key,
       '{' || concat_ws(',',
         CASE WHEN athlete_id IS NOT NULL THEN '"athlete_id":' || CAST(athlete_id AS VARCHAR) END,
         CASE WHEN sport IS NOT NULL THEN '"sport":' || CAST(to_json(sport) AS VARCHAR) END,
         CASE WHEN medal IS NOT NULL THEN '"medal":' || CAST(to_json(medal) AS VARCHAR) END) || '}' AS value
FROM athlete_event_results),
     m AS (SELECT regexp_replace(regexp_replace(replace(value, '\', ''), '^"', ''), '"$', '') AS s FROM p),
     j0 AS (SELECT * REPLACE (CASE WHEN json_valid(s) THEN s END AS s) FROM m),
     j AS (SELECT *, coalesce(json_type(s) = 'OBJECT', false) AS ok FROM j0),
     e AS (SELECT CASE WHEN ok AND json_type(s, '$.athlete_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(s, '$.athlete_id') AS INTEGER) END AS athlete_id,
       CASE WHEN ok AND json_type(s, '$.sport') = 'VARCHAR' THEN json_extract_string(s, '$.sport') END AS sport,
       CASE WHEN ok AND json_type(s, '$.medal') = 'VARCHAR' THEN json_extract_string(s, '$.medal') END AS medal FROM j),
     v AS (SELECT * FROM (SELECT athlete_id, name, sex, born, CASE WHEN regexp_full_match(height, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?\s*') THEN TRY_CAST(regexp_extract(height, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE) WHEN regexp_full_match(height, '\s*[+-]?(?i:nan)\s*') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(height, '\s*-(?i:infinity)\s*') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_full_match(height, '\s*\+?(?i:infinity)\s*') THEN CAST('Infinity' AS DOUBLE) END AS height, CASE WHEN regexp_full_match(weight, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?\s*') THEN TRY_CAST(regexp_extract(weight, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE) WHEN regexp_full_match(weight, '\s*[+-]?(?i:nan)\s*') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(weight, '\s*-(?i:infinity)\s*') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_full_match(weight, '\s*\+?(?i:infinity)\s*') THEN CAST('Infinity' AS DOUBLE) END AS weight, country, country_noc, description, special_notes FROM athlete_bio) WHERE height IS NOT NULL AND weight IS NOT NULL)
SELECT e.sport, e.medal, v.sex, v.country_noc, avg(v.height) AS avg_height, avg(v.weight) AS avg_weight
FROM e JOIN v ON v.athlete_id = e.athlete_id
GROUP BY e.sport, e.medal, v.sex, v.country_noc

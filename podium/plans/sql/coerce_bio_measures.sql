-- Height and weight parsed by the lenient measure rule; everything else unchanged.
SELECT athlete_id, name, sex, born, CASE WHEN regexp_full_match(height, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?\s*') THEN TRY_CAST(regexp_extract(height, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE) WHEN regexp_full_match(height, '\s*[+-]?(?i:nan)\s*') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(height, '\s*-(?i:infinity)\s*') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_full_match(height, '\s*\+?(?i:infinity)\s*') THEN CAST('Infinity' AS DOUBLE) END AS height, CASE WHEN regexp_full_match(weight, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?\s*') THEN TRY_CAST(regexp_extract(weight, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE) WHEN regexp_full_match(weight, '\s*[+-]?(?i:nan)\s*') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(weight, '\s*-(?i:infinity)\s*') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_full_match(weight, '\s*\+?(?i:infinity)\s*') THEN CAST('Infinity' AS DOUBLE) END AS weight,
       country, country_noc, description, special_notes
FROM athlete_bio

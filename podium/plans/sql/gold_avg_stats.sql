-- Means of the parsed measures per (sport, medal, sex, result country) over the joined silver
-- rows. The computation time is not part of this statement.
WITH r AS (SELECT DISTINCT result_id, athlete_id, trim(lower(regexp_replace(replace(edition, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS edition, edition_id, trim(lower(regexp_replace(replace(country_noc, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS country_noc, trim(lower(regexp_replace(replace(sport, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS sport, trim(lower(regexp_replace(replace(event, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS event, trim(lower(regexp_replace(replace(athlete, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS athlete, trim(lower(regexp_replace(replace(pos, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS pos, trim(lower(regexp_replace(replace(medal, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS medal, is_team_sport FROM athlete_event_results),
     b AS (SELECT DISTINCT athlete_id, trim(lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS name, trim(lower(regexp_replace(replace(sex, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS sex, trim(lower(regexp_replace(replace(born, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS born, trim(lower(regexp_replace(replace(height, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS height, trim(lower(regexp_replace(replace(weight, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS weight, trim(lower(regexp_replace(replace(country, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS country, trim(lower(regexp_replace(replace(country_noc, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS country_noc, trim(lower(regexp_replace(replace(description, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS description, trim(lower(regexp_replace(replace(special_notes, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS special_notes FROM athlete_bio)
SELECT r.sport, r.medal, b.sex, r.country_noc, avg(CASE WHEN regexp_full_match(b.height, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?\s*') THEN TRY_CAST(regexp_extract(b.height, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE) WHEN regexp_full_match(b.height, '\s*[+-]?(?i:nan)\s*') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(b.height, '\s*-(?i:infinity)\s*') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_full_match(b.height, '\s*\+?(?i:infinity)\s*') THEN CAST('Infinity' AS DOUBLE) END) AS avg_height, avg(CASE WHEN regexp_full_match(b.weight, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?\s*') THEN TRY_CAST(regexp_extract(b.weight, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE) WHEN regexp_full_match(b.weight, '\s*[+-]?(?i:nan)\s*') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(b.weight, '\s*-(?i:infinity)\s*') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_full_match(b.weight, '\s*\+?(?i:infinity)\s*') THEN CAST('Infinity' AS DOUBLE) END) AS avg_weight
FROM r JOIN b ON r.athlete_id = b.athlete_id
GROUP BY r.sport, r.medal, b.sex, r.country_noc

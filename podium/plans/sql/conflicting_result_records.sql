-- Result ids with two or more distinct silver result rows.
WITH r AS (SELECT DISTINCT result_id, athlete_id, trim(lower(regexp_replace(replace(edition, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS edition, edition_id, trim(lower(regexp_replace(replace(country_noc, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS country_noc, trim(lower(regexp_replace(replace(sport, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS sport, trim(lower(regexp_replace(replace(event, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS event, trim(lower(regexp_replace(replace(athlete, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS athlete, trim(lower(regexp_replace(replace(pos, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS pos, trim(lower(regexp_replace(replace(medal, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS medal, is_team_sport FROM athlete_event_results)
SELECT result_id, count(*) AS variants FROM r GROUP BY result_id HAVING count(*) > 1

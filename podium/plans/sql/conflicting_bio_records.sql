-- Athlete ids with two or more distinct silver bio rows.
WITH b AS (SELECT DISTINCT athlete_id, trim(lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS name, trim(lower(regexp_replace(replace(sex, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS sex, trim(lower(regexp_replace(replace(born, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS born, trim(lower(regexp_replace(replace(height, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS height, trim(lower(regexp_replace(replace(weight, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS weight, trim(lower(regexp_replace(replace(country, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS country, trim(lower(regexp_replace(replace(country_noc, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS country_noc, trim(lower(regexp_replace(replace(description, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS description, trim(lower(regexp_replace(replace(special_notes, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS special_notes FROM athlete_bio)
SELECT athlete_id, count(*) AS variants FROM b GROUP BY athlete_id HAVING count(*) > 1

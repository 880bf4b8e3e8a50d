-- One keyed message per result row: result_id as text, and a compact JSON object of
-- athlete_id, sport and medal with NULL fields left out.
SELECT CAST(result_id AS VARCHAR) AS key,
       '{' || concat_ws(',',
         CASE WHEN athlete_id IS NOT NULL THEN '"athlete_id":' || CAST(athlete_id AS VARCHAR) END,
         CASE WHEN sport IS NOT NULL THEN '"sport":' || CAST(to_json(sport) AS VARCHAR) END,
         CASE WHEN medal IS NOT NULL THEN '"medal":' || CAST(to_json(medal) AS VARCHAR) END) || '}' AS value
FROM athlete_event_results

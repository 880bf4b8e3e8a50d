-- One row per distinct raw result row, text compared exactly.
SELECT DISTINCT * FROM athlete_event_results

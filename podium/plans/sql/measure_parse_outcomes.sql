-- Outcome of parsing each bio measure's text, counted per measure and outcome.
WITH m AS (
  SELECT 'height' AS measure, height AS t FROM athlete_bio
  UNION ALL
  SELECT 'weight' AS measure, weight AS t FROM athlete_bio),
v AS (SELECT measure, t, CASE WHEN regexp_full_match(t, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?\s*') THEN TRY_CAST(regexp_extract(t, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE) WHEN regexp_full_match(t, '\s*[+-]?(?i:nan)\s*') THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(t, '\s*-(?i:infinity)\s*') THEN CAST('-Infinity' AS DOUBLE) WHEN regexp_full_match(t, '\s*\+?(?i:infinity)\s*') THEN CAST('Infinity' AS DOUBLE) END AS x FROM m)
SELECT measure,
       CASE WHEN t IS NULL THEN 'missing'
            WHEN trim(t, ' ') = '' THEN 'empty'
            WHEN x IS NULL THEN 'unparseable'
            WHEN isnan(x) THEN 'nan'
            WHEN isinf(x) THEN 'infinite'
            ELSE 'number' END AS outcome,
       count(*) AS rows
FROM v GROUP BY ALL

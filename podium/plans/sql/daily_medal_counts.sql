-- Medals per UTC day and athlete's country. Records of equal key and value are one result, won on
-- the day of the earliest; a record without a key is a result of its own.
WITH m AS (SELECT *, CASE WHEN starts_with(decode(value), '"') THEN CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'VARCHAR' THEN json_extract_string(decode(value), '$') END ELSE decode(value) END AS s FROM result_messages),
     o AS (SELECT * FROM m WHERE json_valid(s) AND json_type(CASE WHEN json_valid(s) THEN s END) = 'OBJECT'),
     e AS (SELECT key, value, "timestamp", CASE WHEN key IS NULL THEN row("partition", "offset") END AS single,
                  CASE WHEN json_type(s, '$.athlete_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(s, '$.athlete_id') AS INTEGER) END AS athlete_id,
                  CASE WHEN json_type(s, '$.medal') = 'VARCHAR' THEN trim(lower(json_extract_string(s, '$.medal')), ' ') END AS medal
           FROM o),
     r AS (SELECT CAST(min("timestamp") AS DATE) AS day, athlete_id, medal FROM e
           WHERE medal IN ('gold', 'silver', 'bronze') GROUP BY key, value, single, athlete_id, medal),
     c AS (SELECT DISTINCT athlete_id, trim(lower(regexp_replace(replace(country_noc, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' ') AS country_noc FROM athlete_bio)
SELECT r.day, c.country_noc, count(*) FILTER (medal = 'gold') AS gold, count(*) FILTER (medal = 'silver') AS silver, count(*) FILTER (medal = 'bronze') AS bronze
FROM r LEFT JOIN c ON c.athlete_id = r.athlete_id
GROUP BY r.day, c.country_noc

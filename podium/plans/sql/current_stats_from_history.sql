-- The distinct decoded rows stamped with the greatest timestamp.
WITH m AS (SELECT regexp_replace(regexp_replace(replace(decode(value), '\', ''), '^"', ''), '"$', '') AS s FROM stat_messages),
     j0 AS (SELECT * REPLACE (CASE WHEN json_valid(s) THEN s END AS s) FROM m),
     j AS (SELECT *, coalesce(json_type(s) = 'OBJECT', false) AS ok FROM j0),
     d AS (SELECT CASE WHEN ok AND json_type(s, '$.sport') = 'VARCHAR' THEN json_extract_string(s, '$.sport') END AS sport,
       CASE WHEN ok AND json_type(s, '$.medal') = 'VARCHAR' THEN json_extract_string(s, '$.medal') END AS medal,
       CASE WHEN ok AND json_type(s, '$.sex') = 'VARCHAR' THEN json_extract_string(s, '$.sex') END AS sex,
       CASE WHEN ok AND json_type(s, '$.country_noc') = 'VARCHAR' THEN json_extract_string(s, '$.country_noc') END AS country_noc,
       CASE WHEN ok AND json_type(s, '$.avg_height') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(s, '$.avg_height') AS DOUBLE) END AS avg_height,
       CASE WHEN ok AND json_type(s, '$.avg_weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(s, '$.avg_weight') AS DOUBLE) END AS avg_weight,
       CASE WHEN ok AND json_type(s, '$.timestamp') = 'VARCHAR' THEN timezone('UTC', TRY_CAST(json_extract_string(s, '$.timestamp') AS TIMESTAMPTZ)) END AS "timestamp" FROM j)
SELECT DISTINCT * FROM d WHERE "timestamp" = (SELECT max("timestamp") FROM d)

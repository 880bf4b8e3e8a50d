-- Result records repeating the key and value of an earlier record (by record time, then
-- partition and offset), with the position of the first one.
WITH m AS (
  SELECT decode(key) AS key, decode(value) AS value, timezone('UTC', "timestamp") AS "timestamp", "partition", "offset",
         row_number() OVER (PARTITION BY decode(key), decode(value) ORDER BY "timestamp", "partition", "offset") AS nth,
         first_value(timezone('UTC', "timestamp")) OVER w AS first_timestamp,
         first_value("partition") OVER w AS first_partition,
         first_value("offset") OVER w AS first_offset
  FROM result_messages
  WINDOW w AS (PARTITION BY decode(key), decode(value) ORDER BY "timestamp", "partition", "offset"))
SELECT key, value, "timestamp", "partition", "offset", first_timestamp, first_partition, first_offset
FROM m WHERE nth > 1

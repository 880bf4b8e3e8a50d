-- Result records whose record time is earlier than the greatest time of the records before
-- them in the same topic partition.
SELECT topic, "partition", "offset", "timestamp", latest_before FROM (
  SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
         timezone('UTC', max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS latest_before
  FROM result_messages)
WHERE "timestamp" < latest_before

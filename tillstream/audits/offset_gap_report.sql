SELECT partition_no, below + 1 AS first_missing, offset_no - 1 AS last_missing, offset_no - below - 1 AS missing
FROM (SELECT *, lag(offset_no) OVER (PARTITION BY partition_no ORDER BY offset_no) AS below FROM topic_messages)
WHERE offset_no - below > 1

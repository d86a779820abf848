WITH sent AS (
    SELECT *, min(offset_no) OVER (PARTITION BY partition_no, msg_key, msg_value) AS original FROM topic_messages
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY partition_no ORDER BY offset_no) AS place FROM sent
),
repeats AS (
    SELECT *, place - row_number() OVER (PARTITION BY partition_no ORDER BY offset_no) AS run
    FROM placed
    WHERE msg_value IS NOT NULL AND original < offset_no
)
SELECT partition_no,
       min(offset_no) AS first_offset,
       max(offset_no) AS last_offset,
       count(*) AS messages,
       arg_min(original, offset_no) AS original_offset
FROM repeats
GROUP BY partition_no, run
HAVING count(*) >= 3

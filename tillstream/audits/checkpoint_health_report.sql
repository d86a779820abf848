WITH history AS (
    SELECT *,
           count(*) FILTER (completed) OVER earlier AS stretch,
           last_value(if(completed, saved_at, NULL) IGNORE NULLS) OVER earlier AS last_at,
           last_value(if(completed, next_offset, NULL) IGNORE NULLS) OVER earlier AS last_offset
    FROM saved_offsets
    WINDOW earlier AS (PARTITION BY reader_name, partition_no ORDER BY saved_at, save_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), runs AS (
    SELECT *, count(*) FILTER (NOT completed) OVER (PARTITION BY reader_name, partition_no, stretch) AS in_a_row
    FROM history
)
SELECT reader_name,
       partition_no,
       count(*) AS saves,
       count(*) FILTER (NOT completed) AS failed_saves,
       max(in_a_row) AS most_failures_in_a_row,
       max(in_a_row) > 3 AS over_tolerance,
       max(epoch_us(saved_at) // 1000 - epoch_us(last_at) // 1000) FILTER (completed) AS longest_wait_ms,
       count(*) FILTER (completed AND next_offset < last_offset) AS rewinds
FROM runs
GROUP BY reader_name, partition_no

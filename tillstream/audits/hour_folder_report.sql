WITH files AS (
    SELECT hour_folder, try_strptime(hour_folder, '%Y-%m-%d--%H') AS started, file_name, count(*) AS lines
    FROM landed_lines
    GROUP BY ALL
)
SELECT hour_folder,
       count(*) AS files,
       sum(lines)::BIGINT AS row_count,
       min(lines) AS smallest_file_rows,
       max(lines) AS largest_file_rows,
       date_diff('hour', lag(started) OVER (ORDER BY started NULLS FIRST), started) - 1 AS idle_hours_before
FROM files
GROUP BY hour_folder, started

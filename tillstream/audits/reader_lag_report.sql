WITH positions AS (
    FROM saved_offsets
    WHERE completed
    QUALIFY row_number() OVER (PARTITION BY reader_name, partition_no ORDER BY saved_at DESC, save_id DESC) = 1
),
offered AS (
    SELECT *, unnest((SELECT list(DISTINCT reader_name) FROM saved_offsets)) AS reader_name FROM topic_messages
),
judged AS (
    SELECT *, next_offset IS NULL OR offset_no >= next_offset AS pending
    FROM offered LEFT JOIN positions USING (reader_name, partition_no)
)
SELECT reader_name,
       partition_no,
       next_offset,
       count(*) FILTER (pending) AS pending_messages,
       coalesce(sum(octet_length(msg_value)) FILTER (pending), 0)::BIGINT AS pending_bytes,
       min(sent_at) FILTER (pending) AS oldest_pending_at,
       coalesce(next_offset < min(offset_no), false) AS overtaken
FROM judged
GROUP BY reader_name, partition_no, next_offset

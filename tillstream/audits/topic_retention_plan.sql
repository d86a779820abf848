WITH newest AS (
    SELECT *
    FROM saved_offsets
    WHERE completed
    QUALIFY row_number() OVER (PARTITION BY reader_name, partition_no ORDER BY saved_at DESC, save_id DESC) = 1
         OR save_kind = 'savepoint' AND row_number() OVER (
                PARTITION BY reader_name, partition_no, save_kind ORDER BY saved_at DESC, save_id DESC) = 1
), needs AS (
    SELECT partition_no, min(next_offset) AS keep_from, first(reader_name ORDER BY next_offset, reader_name) AS held_by
    FROM newest
    GROUP BY partition_no
    HAVING count(DISTINCT reader_name) = (SELECT count(DISTINCT reader_name) FROM saved_offsets)
)
SELECT partition_no,
       keep_from,
       held_by,
       count(*) AS messages,
       count(*) FILTER (offset_no < keep_from) AS droppable_messages,
       coalesce(sum(octet_length(msg_value)) FILTER (offset_no < keep_from), 0)::BIGINT AS droppable_bytes
FROM topic_messages LEFT JOIN needs USING (partition_no)
GROUP BY ALL

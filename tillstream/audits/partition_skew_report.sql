WITH counted AS (
    SELECT *, count(msg_key) OVER (PARTITION BY partition_no, msg_key) AS key_messages FROM topic_messages
)
SELECT partition_no,
       count(*) AS messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       count(*) / avg(count(*)) OVER () AS load_ratio,
       count(*) - count(msg_key) AS null_keys,
       count(DISTINCT msg_key) AS distinct_keys,
       first(msg_key ORDER BY key_messages DESC, msg_key) AS top_key,
       max(key_messages) AS top_key_messages
FROM counted
GROUP BY partition_no

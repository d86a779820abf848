SELECT msg_key, partition_no, offset_no, sent_at, msg_value
FROM topic_messages
WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY sent_at DESC, partition_no DESC, offset_no DESC) = 1
    AND msg_value IS NOT NULL

SELECT msg_key,
       count(*) AS partitions,
       sum(sent)::BIGINT AS messages,
       first(partition_no ORDER BY sent DESC, partition_no) AS home_partition,
       (sum(sent) - max(sent))::BIGINT AS stray_messages
FROM (SELECT msg_key, partition_no, count(*) AS sent FROM topic_messages WHERE msg_key IS NOT NULL GROUP BY ALL)
GROUP BY msg_key
HAVING count(*) > 1

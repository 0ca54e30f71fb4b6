-- The messages whose body is one JSON object.
SELECT msg_partition, msg_offset, document
FROM (SELECT *, try_cast(try(decode(body)) AS JSON) AS document FROM topic_messages)
WHERE json_type(document) = 'OBJECT'

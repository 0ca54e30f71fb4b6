-- The last value of each top-level key of each readable message.
SELECT msg_partition, msg_offset, member.key AS field_name,
    CASE WHEN member.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        WHEN member.type = 'VARCHAR' THEN 'string'
        ELSE lower(member.type) END AS value_type,
    member.value ->> '$' AS value_text,
    CASE WHEN value_type = 'number' AND isfinite(try_cast(value_text AS DOUBLE)) THEN value_text::DOUBLE END AS number
FROM readable_bodies, LATERAL json_each(document) AS member
QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset, member.key ORDER BY member.id DESC) = 1

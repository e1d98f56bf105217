WITH members AS (
    SELECT channel, object, received_at, unnest(list_distinct(json_keys(object))) AS field
    FROM {{feed_fields}}
)
SELECT channel AS message_type, field, count(*) AS messages,
       count(*) FILTER (json_type(object, '/' || field) = 'NULL') AS null_values,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM members
GROUP BY channel, field

SELECT capture_id, count(outcome) AS messages,
       count(*) FILTER (outcome = 'outside_box') AS outside_box,
       count(*) FILTER (outcome = 'malformed') AS malformed,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'bad_number') AS bad_number,
       count(*) FILTER (outcome = 'unsubscribed') AS unsubscribed,
       count(*) FILTER (outcome = 'published') AS published
FROM capture_runs LEFT JOIN {{feed_outcomes}} USING (capture_id)
GROUP BY capture_id

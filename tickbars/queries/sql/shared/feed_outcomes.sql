-- The messages of known captures, each with what became of it.
SELECT m.*,
       CASE WHEN received_at NOT BETWEEN started_at AND started_at + INTERVAL 120 SECOND
                THEN 'outside_box'
            WHEN object IS NULL THEN 'malformed'
            WHEN NOT is_trade THEN 'skipped'
            WHEN price IS NULL OR volume IS NULL THEN 'bad_number'
            WHEN list_contains(product_ids, symbol) AND list_contains(channels, channel)
                THEN 'published'
            ELSE 'unsubscribed' END AS outcome
FROM {{feed_fields}} m JOIN capture_runs USING (capture_id)

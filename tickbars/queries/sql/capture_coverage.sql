WITH listening AS (
    SELECT DISTINCT capture_id, started_at, unnest(product_ids) AS symbol
    FROM capture_runs
    WHERE list_contains(channels, 'ticker')
), linked AS (
    SELECT *, started_at > lag(started_at) OVER (
                  PARTITION BY symbol ORDER BY started_at, capture_id
              ) + INTERVAL 120 SECOND AS follows_silence
    FROM listening
    WHERE symbol IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (follows_silence) OVER (
                  PARTITION BY symbol ORDER BY started_at, capture_id
              ) AS period
    FROM linked
)
SELECT symbol, min(started_at) AS listened_from,
       max(started_at) + INTERVAL 120 SECOND AS listened_to, count(*) AS captures
FROM numbered
GROUP BY symbol, period

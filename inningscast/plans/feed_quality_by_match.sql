-- Resent, corrected and late messages per live match.
SELECT mid, count(*) AS messages, count(DISTINCT event_id) AS deliveries,
       count(DISTINCT (event_id, seq)) AS versions,
       count(*) - count(DISTINCT (event_id, seq)) AS resends,
       count(DISTINCT (event_id, seq)) FILTER (WHERE seq > 1) AS corrections,
       count(*) FILTER (WHERE epoch_us(sent_at) - epoch_us(event_time) > 600000000) AS late_messages,
       max((epoch_us(sent_at) - epoch_us(event_time)) / 1e6) AS max_delay_seconds
FROM ball_events GROUP BY mid

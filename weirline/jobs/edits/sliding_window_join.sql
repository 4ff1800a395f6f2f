WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 1 SECOND, ts) - to_seconds(unnest(range(5))) AS window_start
    FROM page_edits
)
SELECT human.seq AS human_seq, bot.seq AS bot_seq, window_start, channel, title,
       human.byte_diff AS human_diff, bot.byte_diff AS bot_diff
FROM windowed AS human
JOIN windowed AS bot USING (channel, title, window_start)
WHERE NOT human.is_bot AND bot.is_bot

-- uses: tick_returns
SELECT asset, if(performance > 0, 'up', 'down') AS direction, date_trunc('hour', ts) AS hour_start,
    min(ts) AS first_ts, max(ts) AS last_ts, arg_max(performance, abs(performance)) AS extreme
FROM tick_returns
WHERE performance >= 0.02 OR performance <= -0.02
GROUP BY ALL

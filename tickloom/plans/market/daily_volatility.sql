-- uses: hourly_returns
SELECT asset, currency, hour_start::DATE AS day, count(*)::INT AS hours,
    sqrt(sum(log_return * log_return)) AS volatility, max(abs(log_return)) AS largest_move
FROM hourly_returns
GROUP BY ALL

-- uses: hourly_returns
SELECT a.asset, b.asset AS benchmark, count(*) AS hours,
    CASE WHEN count(DISTINCT a.log_return) > 1 AND count(DISTINCT b.log_return) > 1
        THEN corr(a.log_return, b.log_return) END AS correlation,
    CASE WHEN count(DISTINCT b.log_return) > 1 THEN regr_slope(a.log_return, b.log_return) END AS beta
FROM hourly_returns a JOIN hourly_returns b USING (currency, hour_start)
WHERE currency = 'usd' AND a.asset <> b.asset AND b.asset IN (SELECT asset FROM watchlist WHERE currency = 'usd')
GROUP BY ALL
HAVING count(*) >= 12

-- uses: settled_samples
SELECT * FROM settled_samples QUALIFY ts = max(ts) OVER (PARTITION BY job, instance, metric)

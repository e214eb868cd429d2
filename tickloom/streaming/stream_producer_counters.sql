-- uses: delivery_counts, stage_timings
SELECT * FROM delivery_counts JOIN stage_timings USING (instance)

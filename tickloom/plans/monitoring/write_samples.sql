-- uses: settled_samples
SELECT * FROM settled_samples

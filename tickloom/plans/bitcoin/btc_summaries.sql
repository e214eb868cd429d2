-- uses: btc_list_entries
SELECT * EXCLUDE (valid) FROM btc_list_entries WHERE valid

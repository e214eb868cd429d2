-- uses: btc_latest_details
SELECT * EXCLUDE (vin, vout, first_seen), len(vin)::INT AS inputs, len(vout)::INT AS outputs FROM btc_latest_details

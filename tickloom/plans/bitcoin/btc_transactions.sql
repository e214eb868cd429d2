-- uses: btc_valid_details
SELECT * EXCLUDE (vin, vout), len(vin)::INT AS inputs, len(vout)::INT AS outputs FROM btc_valid_details

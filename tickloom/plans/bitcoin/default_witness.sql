-- uses: btc_valid_details
SELECT response_id, (generate_subscripts(vin, 1) - 1)::INT AS idx,
    len(unnest(vin) -> '$.witness[*]')::INT AS witness_items
FROM btc_valid_details

-- DuckDB reads a trailing comma, which JSON does not allow, so that is looked for outside the strings.
SELECT response_id, fetched_at, try_cast(body AS JSON) -> '$[*]' AS entries
FROM btc_list_responses
WHERE http_status = 200
    AND json_type(try_cast(body AS JSON)) = 'ARRAY'
    AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), ',\s*[\]}]')

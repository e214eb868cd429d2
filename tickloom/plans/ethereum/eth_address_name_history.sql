-- uses: eth_lowered_sightings
WITH observations AS (
    SELECT from_id AS address, from_name AS name, fetched_at, page_id, pos, 0 AS side FROM eth_lowered_sightings
    UNION ALL SELECT to_id, to_name, fetched_at, page_id, pos, 1 FROM eth_lowered_sightings
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY address ORDER BY fetched_at, page_id, pos, side) AS n,
        row_number() OVER (PARTITION BY address, name ORDER BY fetched_at, page_id, pos, side) AS n_of_name
    FROM observations
    WHERE name <> ''
),
runs AS (
    SELECT address, name, min(n) AS n, min(fetched_at) AS valid_from, count(*) AS observations
    FROM numbered
    GROUP BY address, name, n - n_of_name
)
SELECT address, (row_number() OVER w)::INT AS version, name, valid_from, lead(valid_from) OVER w AS valid_to, observations
FROM runs
WINDOW w AS (PARTITION BY address ORDER BY n)

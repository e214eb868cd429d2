-- Patterns cannot match tags up, so this holds for pages whose rows, cells and anchors are closed,
-- except where the page is cut off. The tests of the markup rules cover the rest.
WITH visible AS (
    SELECT page_id, fetched_at,
        regexp_extract_all(
            regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>|<style.*?</style>', '', 'g'),
            '(?is)<tr\b.*?(</tr>|$)'
        ) AS trs
    FROM eth_pages
),
table_rows AS (
    SELECT page_id, fetched_at, (generate_subscripts(trs, 1) - 1)::INT AS pos,
        regexp_extract_all(unnest(trs), '(?is)<td\b.*?(</td>|$)') AS cells
    FROM visible
),
pieces AS (
    SELECT page_id, fetched_at, pos, len(cells)::INT AS width,
        list_transform([
            regexp_extract_all(cells[2], '(?s)<[aA] [^>]*\bmyFnExpandBox_searchVal\b.*?</[aA]>')[1],
            cells[3], cells[4], cells[5], cells[12],
            regexp_extract_all(cells[11], '(?is)<span.*?</span>')[1],
            regexp_extract_all(cells[11], '(?is)<span.*?</span>')[2],
            regexp_extract_all(cells[8], '(?is)<a\b.*?</a>')[1],
            regexp_extract_all(cells[10], '(?is)<a\b.*?</a>')[1],
            regexp_extract_all(cells[8], 'Copy Address.[^>]*data-clipboard-text="?([^">]*)', 1)[1],
            regexp_extract_all(cells[10], 'Copy Address.[^>]*data-clipboard-text="?([^">]*)', 1)[1]
        ], lambda piece: regexp_replace(piece, '<[^>]*>', '', 'g')
            .replace('&nbsp;', chr(160)).replace('&lt;', '<').replace('&#39;', '''').replace('&amp;', '&')
        ) AS shown
    FROM table_rows
    WHERE pos > 0
)
SELECT page_id, fetched_at, pos, width, shown[1] AS txid, shown[2] AS method, shown[3] AS blockno, shown[4] AS age,
    shown[5] AS fee, shown[6] AS amount, shown[7] AS value_usd, shown[8] AS from_name, shown[9] AS to_name,
    shown[10] AS from_id, shown[11] AS to_id
FROM pieces

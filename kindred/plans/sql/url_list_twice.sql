-- Trimmed, non-blank URL list lines, each twice: the folder after two appending runs.
WITH lines AS (
    SELECT regexp_replace(line, '^[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+$', '', 'g') AS url
    FROM url_list_lines)
SELECT url FROM lines WHERE url <> ''
UNION ALL
SELECT url FROM lines WHERE url <> ''

-- URL list lines trimmed of Unicode white space at both ends, blank lines dropped.
SELECT list_id, line_no, url FROM (
    SELECT list_id, line_no,
           regexp_replace(line, '^[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+$', '', 'g') AS url
    FROM url_list_lines)
WHERE url <> ''

WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page
    FROM pages
)
SELECT page_id, payload_bytes,
       -- Five hex digits are four base32 digits.
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(hex_digest, i // 4 * 5 + 1, 5))::BIGINT >> (15 - i % 4 * 5)) % 32
           ]
           FOR i IN range(32)
       ], '') AS payload_digest,
       if(page_id = first_page, 'response', 'revisit') AS record_type,
       nullif(first_page, page_id) AS refers_to
FROM payloads

WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), holders AS (
    SELECT *, if(payload_bytes >= 1000, max(page_id) OVER (PARTITION BY payload_digest), page_id) AS holder
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(holder = page_id, 'response', 'revisit') AS record_type,
       nullif(holder, page_id) AS refers_to,
       3 AS n_records
FROM holders

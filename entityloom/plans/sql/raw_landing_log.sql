-- One raw log entry per landed record and mapping of its integration and kind.
WITH m AS (SELECT DISTINCT integration, kind, resource_index, selector FROM mappings)
SELECT r.record_seq, r.kind, CAST(m.resource_index AS INTEGER) AS resource_index,
       'upsert' AS operation, 'resync' AS trigger,
       CAST(floor(epoch_us(r.extracted_at) / 1000) AS BIGINT) AS extracted_at_ms,
       sha256(trim(m.selector, E' \t\r\n')) AS selector_hash, r.payload
FROM raw_records r JOIN m ON m.integration = r.integration AND m.kind = r.kind

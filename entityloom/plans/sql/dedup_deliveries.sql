-- Each queue entry once; copies of an entry are identical rows.
SELECT DISTINCT entry_id, event_id, webhook_path, queued_at_ns
FROM queue_entries

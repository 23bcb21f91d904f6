-- First five landed records of each kind by landing order.
SELECT kind, CAST(rn AS INTEGER) AS rank, record_seq, payload
FROM (SELECT kind, record_seq, payload, row_number() OVER (PARTITION BY kind ORDER BY record_seq) AS rn FROM raw_records)
WHERE rn <= 5

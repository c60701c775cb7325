-- The transactions polled since 1 March, labelled against their state before.
WITH polls AS (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (polled_at))) AS state FROM billing_transactions),
earlier AS (SELECT DISTINCT ON (transaction_id) * FROM polls WHERE polled_at < '2024-03-01' ORDER BY polled_at DESC),
later AS (SELECT DISTINCT ON (transaction_id) * FROM polls WHERE polled_at >= '2024-03-01' ORDER BY polled_at DESC)
SELECT
    transaction_id,
    CASE
        WHEN e.polled_at IS NULL THEN 'inserted'
        WHEN e.state IS DISTINCT FROM l.state THEN 'modified'
        ELSE 'unchanged'
    END AS change_type,
    l.status, l.bill_status, l.invoice_id, l.payment_id,
    e.status AS old_status,
    e.bill_status AS old_bill_status
FROM later l LEFT JOIN earlier e USING (transaction_id)

-- Dispenses on final prescriptions per day, without returns.
SELECT d.dispensed_at::DATE AS txn_date, count(*) AS total, 0 AS is_sent
FROM (SELECT unnest(dispenses) AS d FROM prescriptions WHERE status = 'final')
WHERE d.status = 'normal' AND d.dispensed_at IS NOT NULL AND d.return_ind IS DISTINCT FROM '1'
GROUP BY ALL

-- Active staff per job group on 1 April 2024.
WITH staff_types (job_group, label) AS (
    VALUES
        ('MEDIS', 'JumlahDokter'), ('PERAWAT', 'JumlahPerawat'), ('KES LAIN', 'JumlahPenunjang'),
        ('NON KES', 'JumlahStaffAdministrasi')
)
SELECT
    DATE '2024-04-01' AS report_date,
    coalesce(label, 'Tidak Diketahui') AS staff_type,
    count(*) AS total,
    0 AS is_sent
FROM staff LEFT JOIN staff_types USING (job_group)
WHERE status = 'active'
GROUP BY ALL

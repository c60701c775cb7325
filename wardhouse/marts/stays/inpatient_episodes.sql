WITH latest AS (
    FROM admissions QUALIFY row_number() OVER (PARTITION BY patient_id, admission_id ORDER BY polled_at DESC) = 1
), test_patients AS (
    FROM patient_records QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY polled_at DESC) = 1 AND is_test
), bills AS (
    SELECT patient_id, admission_id, sum(amount) AS amount
    FROM (FROM billing_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY polled_at DESC) = 1)
    WHERE status = 'normal' AND bill_status = 'final'
    GROUP BY ALL
), kept AS (
    SELECT patient_id, admitted_at, coalesce(discharged_at, TIMESTAMP 'infinity') AS left_at, amount
    FROM latest ANTI JOIN test_patients USING (patient_id) LEFT JOIN bills USING (patient_id, admission_id)
    WHERE admission_type = 'inpatient' AND status = 'normal' AND patient_id != 1 AND admitted_at <= left_at
), starts AS (
    SELECT DISTINCT patient_id, admitted_at AS started_at
    FROM kept
    WHERE NOT EXISTS (
        FROM kept AS earlier
        WHERE earlier.patient_id = kept.patient_id AND earlier.admitted_at < kept.admitted_at
          AND kept.admitted_at <= earlier.left_at
    )
), episodes AS (
    SELECT kept.patient_id, started_at, nullif(max(left_at), TIMESTAMP 'infinity') AS ended_at,
           count(*) AS admission_count, coalesce(sum(amount), 0)::DECIMAL(30, 2) AS billed_amount
    FROM kept ASOF JOIN starts ON kept.patient_id = starts.patient_id AND admitted_at >= started_at
    GROUP BY ALL
)
SELECT patient_id, started_at, ended_at, admission_count, (ended_at::DATE - started_at::DATE)::INT AS stay_days,
       billed_amount,
       (started_at::DATE - lag(ended_at::DATE) OVER (PARTITION BY patient_id ORDER BY started_at))::INT
           AS days_since_previous,
       coalesce(days_since_previous <= 30, false) AS is_readmission
FROM episodes

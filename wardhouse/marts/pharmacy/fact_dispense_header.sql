-- Every dispense with the amount billed to the patient or the payer.
WITH patients AS (SELECT DISTINCT ON (patient_id) * FROM patient_records ORDER BY polled_at DESC),
headers AS (
    SELECT *, if(payplan_id = 8, d.patient_pay, d.payor_pay) AS amount_text
    FROM (SELECT *, unnest(dispenses) AS d FROM prescriptions)
)
SELECT
    prescription_id, d.order_id, patient_id, admission_id, p.medical_no, payplan_id, org_id,
    d.dispensed_at, d.status, d.billing_id,
    CASE WHEN amount_text IS NOT NULL THEN
        coalesce(try_cast(regexp_extract(amount_text, '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(30, 2)), 0)
    END AS billed_amount
FROM headers LEFT JOIN patients p USING (patient_id)

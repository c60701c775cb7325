-- Each patient's cleansed demographics and latest insurance card.
WITH patients AS (SELECT DISTINCT ON (patient_id) * FROM patient_records ORDER BY polled_at DESC),
encounters AS (SELECT DISTINCT ON (patient_id, admission_id) * FROM admissions ORDER BY polled_at DESC),
cards AS (
    SELECT patient_id, arg_max(card_no, admission_id) AS card_no FROM encounters WHERE card_no IS NOT NULL GROUP BY 1
)
SELECT
    patient_id,
    upper(patient_name) AS patient_name,
    if(regexp_matches(birthplace, '(?i)\d|tdk'), '-', upper(birthplace)) AS birthplace,
    CASE
        WHEN regexp_matches(nationality, '(?i)\d|tdk|tidak|^[^a-z]*$') THEN '-'
        WHEN regexp_matches(nationality, '(?i)wni|indo|esia') THEN 'INDONESIA'
        ELSE upper(nationality)
    END AS nationality,
    if(regexp_matches(national_id, '^$|[A-Za-z]'), '-', national_id) AS national_id,
    if(regexp_matches(phone, '^$|[A-Za-z]'), '-', phone) AS phone,
    if(NOT contains(email, '@') OR regexp_matches(email, '(?i)tdk|tidak'), '-', email) AS email,
    if(regexp_matches(postcode, '^ *$|[A-Za-z]'), '-', trim(postcode, ' ')) AS postcode,
    if(regexp_matches(passport_no, '^$|[A-Za-z]'), '-', passport_no) AS passport_no,
    if(regexp_matches(father_name, '(?i)\d|tdk|^[^a-z]*$'), '-', upper(father_name)) AS father_name,
    if(regexp_matches(mother_name, '(?i)\d|tdk|^[^a-z]*$'), '-', upper(mother_name)) AS mother_name,
    if(regexp_matches(spouse_name, '(?i)\d|tdk|^[^a-z]*$'), '-', upper(spouse_name)) AS spouse_name,
    if(card_no = '', '-', card_no) AS card_no
FROM patients LEFT JOIN cards USING (patient_id)

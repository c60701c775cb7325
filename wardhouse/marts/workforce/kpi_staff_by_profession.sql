-- Active staff in each of the thirteen numbered professions on 1 April 2024.
SELECT
    DATE '2024-04-01' AS txn_date,
    place::INT AS profession_no,
    listed.profession,
    (SELECT count(*) FROM staff WHERE status = 'active' AND staff.profession = listed.profession) AS total,
    0 AS is_sent
FROM unnest([
    'lab_technologist', 'pharmacist', 'midwife', 'nutritionist', 'general_doctor', 'dentist', 'specialist',
    'physiotherapist', 'nurse', 'radiographer', 'other_professional', 'non_medical', 'sanitarian'
]) WITH ORDINALITY AS listed (profession, place)

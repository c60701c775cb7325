-- Per unit and month: the employee days whose start one feed saw alone, or both within 15 minutes or not.
WITH employees AS (FROM staff WHERE status = 'active' AND employee_no <> ''),
app AS (
    SELECT employee_id, work_date, if(min(start_at)::TIME <> '00:00:00', min(start_at), NULL) AS app_in
    FROM attendance_punches
    WHERE feed = 'app'
    GROUP BY 1, 2
),
clock AS (
    SELECT e.employee_id, work_date, if(min(start_at)::TIME <> '00:00:00', min(start_at), NULL) AS clock_in
    FROM attendance_punches p
    JOIN (SELECT employee_no, min(employee_id) AS employee_id FROM employees GROUP BY 1) e
        ON e.employee_no = replace(trim(p.employee_no, ' '), chr(13) || chr(10), '')
    WHERE feed = 'clock'
    GROUP BY 1, 2
)
SELECT
    coalesce(org_id, 0) AS org_id,
    date_trunc('month', work_date)::DATE AS month_start,
    count(app_in) FILTER (clock_in IS NULL) AS app_only,
    count(clock_in) FILTER (app_in IS NULL) AS clock_only,
    count(*) FILTER (abs(date_sub('second', app_in, clock_in)) <= 900) AS agreeing,
    count(*) FILTER (abs(date_sub('second', app_in, clock_in)) > 900) AS conflicting
FROM app FULL JOIN clock USING (employee_id, work_date) JOIN employees USING (employee_id)
GROUP BY 1, 2

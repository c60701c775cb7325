-- One attendance row per active employee and day, from the app and the time clocks.
WITH employees AS (FROM staff WHERE status = 'active' AND employee_no <> ''),
app AS (
    SELECT employee_id, work_date, min(start_at) AS app_in, min(stop_at) AS app_out
    FROM attendance_punches
    WHERE feed = 'app'
    GROUP BY ALL
),
clock AS (
    SELECT e.employee_id, work_date, min(start_at) AS clock_in, min(stop_at) AS clock_out
    FROM attendance_punches p
    JOIN (SELECT employee_no, min(employee_id) AS employee_id FROM employees GROUP BY 1) e
        ON e.employee_no = replace(trim(p.employee_no, ' '), chr(13) || chr(10), '')
    WHERE feed = 'clock'
    GROUP BY ALL
),
merged AS (
    SELECT
        employee_id, work_date,
        coalesce(list_min([t FOR t IN [app_in, clock_in] IF t::TIME <> '00:00:00']), work_date::TIMESTAMP)
            AS start_at,
        coalesce(list_max([t FOR t IN [app_out, clock_out] IF t::TIME <> '00:00:00']), work_date::TIMESTAMP)
            AS last_out,
        if(start_at = clock_in, 1, 0) AS clock_start,
        if(last_out = clock_out, 1, 0) AS clock_stop,
        if(clock_start = 1 AND clock_stop = 1 AND start_at = last_out, work_date::TIMESTAMP, last_out) AS stop_at,
        (start_at::TIME <> '00:00:00')::INT + (stop_at::TIME <> '00:00:00')::INT AS punches,
        if(punches = 2 AND stop_at > start_at, date_sub('second', start_at, stop_at), 0) AS seconds
    FROM app FULL JOIN clock USING (employee_id, work_date)
)
SELECT
    employee_id, work_date,
    coalesce(org_id, 0) AS org_id,
    start_at, stop_at, clock_start, clock_stop,
    printf('%02d:%02d:%02d', seconds // 3600, seconds // 60 % 60, seconds % 60) AS working_hours,
    (punches > 0)::INT AS is_attend
FROM merged JOIN employees USING (employee_id)

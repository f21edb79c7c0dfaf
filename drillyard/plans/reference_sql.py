"""Reference SQL (DuckDB dialect) for some warehouse jobs.

Each constant states, as one plain SQL query over the raw feeds registered as
views under their feed names, what the Spark job of the same name returns. The
tests run both and compare; the Spark jobs do not use this SQL.
"""

# Cleaned unit rows: one per trimmed cadet id, best enrolment status, then the
# highest cadet year, then raw values in file order.
_CLEAN_UNIT = """
unit_ranked AS (
    SELECT *,
        trim(dli_number, ' ') AS k,
        CASE upper(trim(enrollment_status, ' '))
            WHEN 'ACTIVE' THEN 1 WHEN 'ENROLLED' THEN 2 WHEN 'COMPLETED' THEN 3
            WHEN 'PASSED OUT' THEN 4 WHEN 'INACTIVE' THEN 5 ELSE 6 END AS pri
    FROM ncc_unit
),
unit_survivor AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY k ORDER BY pri, cadet_year DESC NULLS LAST,
            dli_number NULLS FIRST, unit NULLS FIRST, group_name NULLS FIRST, directorate NULLS FIRST,
            squadron NULLS FIRST, cadet_year NULLS FIRST, joining_date NULLS FIRST, enrollment_status NULLS FIRST
        ) AS rn
        FROM unit_ranked WHERE k IS NOT NULL
    ) WHERE rn = 1
),
unit_clean AS (
    SELECT k AS dli_number,
        CASE WHEN regexp_full_match(joining_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(joining_date, '%Y-%m-%d') AS DATE)
             WHEN regexp_full_match(joining_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 THEN CAST(try_strptime(joining_date, '%d/%m/%Y') AS DATE) END AS joining_date
    FROM unit_survivor
)"""

# Cleaned attendance marks: one per trimmed attendance id (largest normalized
# status first), kept when the cadet has a cleaned unit row with a joining
# date and the parade is on or after it.
_CLEAN_ATTENDANCE = """
att_survivor AS (
    SELECT * FROM (
        SELECT *, trim(attendance_id, ' ') AS k,
            row_number() OVER (
                PARTITION BY trim(attendance_id, ' ')
                ORDER BY upper(trim(attendance_status, ' ')) DESC NULLS LAST,
                attendance_id NULLS FIRST, dli_number NULLS FIRST, parade_date NULLS FIRST,
                late_status NULLS FIRST, excused_leave NULLS FIRST, attendance_status NULLS FIRST
            ) AS rn
        FROM attendance WHERE trim(attendance_id, ' ') IS NOT NULL
    ) WHERE rn = 1
),
att_std AS (
    SELECT k AS attendance_id, trim(dli_number, ' ') AS dli_number,
        CASE WHEN regexp_full_match(parade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(parade_date, '%Y-%m-%d') AS DATE)
             WHEN regexp_full_match(parade_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 THEN CAST(try_strptime(parade_date, '%d/%m/%Y') AS DATE) END AS parade_date,
        CASE WHEN upper(trim(attendance_status, ' ')) IN ('PRESENT', 'P') THEN 'Present' ELSE 'Absent' END
            AS attendance_status,
        CASE WHEN upper(trim(late_status, ' ')) IN ('YES', 'Y') THEN 'Yes' ELSE 'No' END AS late,
        CASE WHEN upper(trim(excused_leave, ' ')) IN ('YES', 'Y') THEN 'Yes' ELSE 'No' END AS excused
    FROM att_survivor
),
att_clean AS (
    SELECT a.* FROM att_std a JOIN unit_clean u ON a.dli_number = u.dli_number
    WHERE u.joining_date IS NOT NULL AND a.parade_date IS NOT NULL AND a.parade_date >= u.joining_date
)"""

SILVER_ATTENDANCE_SQL = f"""
WITH {_CLEAN_UNIT}, {_CLEAN_ATTENDANCE}
SELECT attendance_id, dli_number, parade_date, attendance_status, late, excused,
    TIMESTAMP '2027-01-01 00:00:00' AS dwh_create_date
FROM att_clean
"""

# Percentage rounded half up in integer hundredths, then scaled exactly.
CADET_YEAR_ATTENDANCE_PERCENTAGE_SQL = f"""
WITH {_CLEAN_UNIT}, {_CLEAN_ATTENDANCE},
per_year AS (
    SELECT dli_number, CAST(year(parade_date) AS INTEGER) AS year,
        CAST(count(DISTINCT parade_date) AS BIGINT) AS total_parades,
        CAST(count(*) FILTER (WHERE attendance_status = 'Present') AS BIGINT) AS present_count,
        CAST(count(*) FILTER (WHERE attendance_status = 'Absent') AS BIGINT) AS absent_count
    FROM att_clean GROUP BY 1, 2
)
SELECT dli_number, year, total_parades, present_count, absent_count,
    CAST(CAST((2 * present_count * 10000 + total_parades) // (2 * total_parades) AS DECIMAL(18, 0))
         * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(12, 2)) AS attendance_percentage
FROM per_year
"""

CADET_YEAR_ATTENDANCE_RATE_SQL = f"""
WITH {_CLEAN_UNIT}, {_CLEAN_ATTENDANCE},
per_year AS (
    SELECT dli_number, CAST(year(parade_date) AS INTEGER) AS year,
        CAST(count(*) FILTER (WHERE attendance_status = 'Present') AS BIGINT) AS present_rows,
        CAST(count(*) AS BIGINT) AS total_rows
    FROM att_clean GROUP BY 1, 2
)
SELECT dli_number, year, present_rows, total_rows,
    CAST(CAST((2 * present_rows * 10000 + total_rows) // (2 * total_rows) AS DECIMAL(18, 0))
         * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(10, 4)) AS att_rate
FROM per_year
"""

ATTENDANCE_BY_WEEKDAY_SQL = f"""
WITH {_CLEAN_UNIT}, {_CLEAN_ATTENDANCE}
SELECT CAST(dayofweek(parade_date) + 1 AS INTEGER) AS day_of_week,
    strftime(min(parade_date), '%A') AS day_name,
    CAST(count(*) AS BIGINT) AS marks,
    CAST(count(*) FILTER (WHERE attendance_status = 'Present') AS BIGINT) AS present_marks,
    count(*) FILTER (WHERE attendance_status = 'Present') / count(*) AS present_share
FROM att_clean GROUP BY 1
"""

FEED_ORPHANS_SQL = """
WITH known AS (SELECT DISTINCT trim(dli_number, ' ') AS d FROM ncc_unit WHERE dli_number IS NOT NULL),
used AS (
    SELECT 'registration' AS feed, trim(dli_number, ' ') AS d FROM registration
    UNION ALL SELECT 'attendance', trim(dli_number, ' ') FROM attendance
    UNION ALL SELECT 'rank_details', trim(dli_number, ' ') FROM rank_details
    UNION ALL SELECT 'camp_details', trim(dli_number, ' ') FROM camp_details
    UNION ALL SELECT 'certificate_results', trim(dli_number, ' ') FROM certificate_results
)
SELECT feed, d AS dli_number, CAST(count(*) AS BIGINT) AS rows
FROM used WHERE d IS NOT NULL AND d NOT IN (SELECT d FROM known)
GROUP BY 1, 2
"""

REFERENCE_SQL = {
    "silver_attendance": SILVER_ATTENDANCE_SQL,
    "cadet_year_attendance_percentage": CADET_YEAR_ATTENDANCE_PERCENTAGE_SQL,
    "cadet_year_attendance_rate": CADET_YEAR_ATTENDANCE_RATE_SQL,
    "attendance_by_weekday": ATTENDANCE_BY_WEEKDAY_SQL,
    "feed_orphans": FEED_ORPHANS_SQL,
}

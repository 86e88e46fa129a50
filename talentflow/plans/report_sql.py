"""SQL oracles for the report and check jobs.

Plain SQL over views named after the tables (``hired_employees``,
``departments``, ``jobs``), written independently of the DataFrame code so
the tests can run it in an embedded SQL engine and compare results.  Each
constant is named for what it computes.
"""

YEAR_2021 = "h.hire_datetime >= TIMESTAMP '2021-01-01 00:00:00' AND h.hire_datetime < TIMESTAMP '2022-01-01 00:00:00'"

QUARTERLY_HIRES_SQL = f"""
SELECT d.department, j.job,
       count(*) FILTER (WHERE month(h.hire_datetime) BETWEEN 1 AND 3)   AS Q1,
       count(*) FILTER (WHERE month(h.hire_datetime) BETWEEN 4 AND 6)   AS Q2,
       count(*) FILTER (WHERE month(h.hire_datetime) BETWEEN 7 AND 9)   AS Q3,
       count(*) FILTER (WHERE month(h.hire_datetime) BETWEEN 10 AND 12) AS Q4
FROM hired_employees h
JOIN departments d ON h.department_id = d.id
JOIN jobs j ON h.job_id = j.id
WHERE {YEAR_2021}
GROUP BY d.department, j.job
ORDER BY d.department, j.job
"""

QUARTERLY_HIRES_ALL_YEARS_SQL = """
SELECT CAST(year(h.hire_datetime) AS INTEGER) AS year, d.department, j.job,
       count(*) FILTER (WHERE month(h.hire_datetime) BETWEEN 1 AND 3)   AS Q1,
       count(*) FILTER (WHERE month(h.hire_datetime) BETWEEN 4 AND 6)   AS Q2,
       count(*) FILTER (WHERE month(h.hire_datetime) BETWEEN 7 AND 9)   AS Q3,
       count(*) FILTER (WHERE month(h.hire_datetime) BETWEEN 10 AND 12) AS Q4
FROM hired_employees h
JOIN departments d ON h.department_id = d.id
JOIN jobs j ON h.job_id = j.id
GROUP BY 1, d.department, j.job
ORDER BY 1, 2, 3
"""

QUARTERLY_HIRES_BY_DEPARTMENT_SQL = f"""
SELECT d.id, d.department,
       count(*) FILTER (WHERE month(h.hire_datetime) BETWEEN 1 AND 3)   AS Q1,
       count(*) FILTER (WHERE month(h.hire_datetime) BETWEEN 4 AND 6)   AS Q2,
       count(*) FILTER (WHERE month(h.hire_datetime) BETWEEN 7 AND 9)   AS Q3,
       count(*) FILTER (WHERE month(h.hire_datetime) BETWEEN 10 AND 12) AS Q4
FROM hired_employees h
JOIN departments d ON h.department_id = d.id
WHERE {YEAR_2021}
GROUP BY d.id, d.department
ORDER BY d.department, d.id
"""

MONTHLY_HIRES_BY_DEPARTMENT_SQL = f"""
SELECT d.id, d.department, CAST(month(h.hire_datetime) AS INTEGER) AS month, count(*) AS hired
FROM hired_employees h
JOIN departments d ON h.department_id = d.id
WHERE {YEAR_2021}
GROUP BY d.id, d.department, 3
ORDER BY 1, 3
"""

HIRES_PER_DEPARTMENT_YEAR_SQL = """
SELECT CAST(year(h.hire_datetime) AS INTEGER) AS year, d.id, d.department, count(*) AS hired
FROM hired_employees h
JOIN departments d ON h.department_id = d.id
GROUP BY 1, d.id, d.department
ORDER BY 1, 2
"""

HIRES_PER_JOB_YEAR_SQL = """
SELECT CAST(year(h.hire_datetime) AS INTEGER) AS year, j.id, j.job, count(*) AS hired
FROM hired_employees h
JOIN jobs j ON h.job_id = j.id
GROUP BY 1, j.id, j.job
ORDER BY 1, 2
"""

DEPARTMENTS_ABOVE_AVERAGE_SQL = f"""
WITH counts AS (
  SELECT d.id, d.department, count(*) AS hired
  FROM hired_employees h JOIN departments d ON h.department_id = d.id
  WHERE {YEAR_2021}
  GROUP BY d.id, d.department
)
SELECT id, department, hired FROM counts
WHERE hired > (SELECT avg(hired) FROM counts)
ORDER BY hired DESC, id
"""

DEPARTMENTS_ABOVE_AVERAGE_KNOWN_JOBS_SQL = f"""
WITH counts AS (
  SELECT d.id, d.department, count(*) AS hired
  FROM hired_employees h
  JOIN departments d ON h.department_id = d.id
  WHERE {YEAR_2021} AND h.job_id IN (SELECT id FROM jobs)
  GROUP BY d.id, d.department
)
SELECT id, department, hired FROM counts
WHERE hired > (SELECT avg(hired) FROM counts)
ORDER BY hired DESC, id
"""

DEPARTMENTS_ABOVE_AVERAGE_ALL_YEARS_SQL = """
WITH counts AS (
  SELECT CAST(year(h.hire_datetime) AS INTEGER) AS year, d.id, d.department, count(*) AS hired
  FROM hired_employees h JOIN departments d ON h.department_id = d.id
  GROUP BY 1, d.id, d.department
)
SELECT c.year, c.id, c.department, c.hired FROM counts c
WHERE c.hired > (SELECT avg(x.hired) FROM counts x WHERE x.year = c.year)
ORDER BY c.year, c.hired DESC, c.id
"""

ABOVE_AVERAGE_DISAGREEMENT_SQL = """
WITH all_jobs AS (
  SELECT CAST(year(h.hire_datetime) AS INTEGER) AS year, d.id, d.department, count(*) AS hired
  FROM hired_employees h JOIN departments d ON h.department_id = d.id
  GROUP BY 1, d.id, d.department
), known AS (
  SELECT CAST(year(h.hire_datetime) AS INTEGER) AS year, d.id, count(*) AS hired
  FROM hired_employees h JOIN departments d ON h.department_id = d.id
  WHERE h.job_id IN (SELECT id FROM jobs)
  GROUP BY 1, d.id
), listed_all AS (
  SELECT a.year, a.id FROM all_jobs a
  WHERE a.hired > (SELECT avg(x.hired) FROM all_jobs x WHERE x.year = a.year)
), listed_known AS (
  SELECT k.year, k.id FROM known k
  WHERE k.hired > (SELECT avg(x.hired) FROM known x WHERE x.year = k.year)
)
SELECT a.year, a.id, a.department,
       (la.id IS NOT NULL) AS in_all_jobs,
       a.hired AS hired_all_jobs,
       CAST(coalesce(k.hired, 0) AS BIGINT) AS hired_known_jobs
FROM all_jobs a
LEFT JOIN known k ON k.year = a.year AND k.id = a.id
LEFT JOIN listed_all la ON la.year = a.year AND la.id = a.id
LEFT JOIN listed_known lk ON lk.year = a.year AND lk.id = a.id
WHERE (la.id IS NOT NULL) <> (lk.id IS NOT NULL)
ORDER BY a.year, a.id
"""

JOBS_ABOVE_AVERAGE_SQL = f"""
WITH counts AS (
  SELECT j.id, j.job, count(*) AS hired
  FROM hired_employees h JOIN jobs j ON h.job_id = j.id
  WHERE {YEAR_2021}
  GROUP BY j.id, j.job
)
SELECT id, job, hired FROM counts
WHERE hired > (SELECT avg(hired) FROM counts)
ORDER BY hired DESC, id
"""

ORPHAN_HIRES_SQL = """
SELECT h.id, h.department_id, h.job_id,
       h.department_id NOT IN (SELECT id FROM departments) AS department_missing,
       (h.job_id IS NOT NULL AND h.job_id NOT IN (SELECT id FROM jobs)) AS job_missing
FROM hired_employees h
WHERE h.department_id NOT IN (SELECT id FROM departments)
   OR (h.job_id IS NOT NULL AND h.job_id NOT IN (SELECT id FROM jobs))
"""

ORPHAN_HIRES_PER_YEAR_SQL = """
SELECT CAST(year(h.hire_datetime) AS INTEGER) AS year,
       count(*) AS hires,
       count(*) FILTER (WHERE d.id IS NULL) AS orphan_department,
       count(*) FILTER (WHERE h.job_id IS NOT NULL AND j.id IS NULL) AS orphan_job,
       count(*) FILTER (WHERE h.job_id IS NULL) AS null_job,
       count(*) FILTER (WHERE d.id IS NOT NULL AND j.id IS NOT NULL) AS in_quarterly,
       count(*) FILTER (WHERE d.id IS NOT NULL) AS in_above_average
FROM hired_employees h
LEFT JOIN departments d ON h.department_id = d.id
LEFT JOIN jobs j ON h.job_id = j.id
GROUP BY 1
ORDER BY 1
"""

CHECK_NOT_NULL_SQL = """
SELECT 'departments' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS nulls, true AS required FROM departments
UNION ALL SELECT 'departments', 'department', count(*) FILTER (WHERE department IS NULL), true FROM departments
UNION ALL SELECT 'jobs', 'id', count(*) FILTER (WHERE id IS NULL), true FROM jobs
UNION ALL SELECT 'jobs', 'job', count(*) FILTER (WHERE job IS NULL), true FROM jobs
UNION ALL SELECT 'hired_employees', 'id', count(*) FILTER (WHERE id IS NULL), true FROM hired_employees
UNION ALL SELECT 'hired_employees', 'name', count(*) FILTER (WHERE name IS NULL), true FROM hired_employees
UNION ALL SELECT 'hired_employees', 'hire_datetime', count(*) FILTER (WHERE hire_datetime IS NULL), true FROM hired_employees
UNION ALL SELECT 'hired_employees', 'department_id', count(*) FILTER (WHERE department_id IS NULL), true FROM hired_employees
UNION ALL SELECT 'hired_employees', 'job_id', count(*) FILTER (WHERE job_id IS NULL), false FROM hired_employees
"""

OVERLONG_NAMES_SQL = """
SELECT 'departments' AS table_name, id, CAST(length(department) AS INTEGER) AS length FROM departments WHERE length(department) > 255
UNION ALL SELECT 'jobs', id, CAST(length(job) AS INTEGER) FROM jobs WHERE length(job) > 255
UNION ALL SELECT 'hired_employees', id, CAST(length(name) AS INTEGER) FROM hired_employees WHERE length(name) > 255
"""

TABLE_INVENTORY_SQL = """
SELECT 'departments' AS table_name, count(*) AS row_count FROM departments
UNION ALL SELECT 'jobs', count(*) FROM jobs
UNION ALL SELECT 'hired_employees', count(*) FROM hired_employees
"""

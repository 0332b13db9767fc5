"""DuckDB reference queries for :mod:`tidemill.plans.employees`."""

_COLUMNS = "emp_id, emp_dept, emp_name, emp_salary, emp_email, emp_phone"

_EMPLOYEES = """WITH employees AS (
    FROM employee_writes WHERE emp_id IS NOT NULL AND emp_dept IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id, emp_dept ORDER BY written_at DESC, write_id DESC) = 1)"""

ALL_EMPLOYEES = f"{_EMPLOYEES} SELECT {_COLUMNS} FROM employees"

LATEST_WRITES = f"{_EMPLOYEES} SELECT {_COLUMNS}, write_id, written_at FROM employees"

DAILY_UPSERTS = """WITH writes AS (
    SELECT DISTINCT write_id, emp_id, emp_dept, make_timestamp(epoch_us(written_at))::DATE AS batch_date
    FROM employee_writes),
keys AS (SELECT DISTINCT emp_id, emp_dept, batch_date FROM writes WHERE emp_id IS NOT NULL AND emp_dept IS NOT NULL),
births AS (SELECT min(batch_date) AS born FROM keys GROUP BY emp_id, emp_dept),
days AS (
    SELECT batch_date, count(*) AS writes, count(*) FILTER (emp_id IS NULL OR emp_dept IS NULL) AS rejected,
           (SELECT count(*) FROM births WHERE born = batch_date) AS new_keys
    FROM writes GROUP BY batch_date)
SELECT *, (SELECT count(*) FROM keys WHERE keys.batch_date = days.batch_date) - new_keys AS overwritten_keys,
       (SELECT count(*) FROM births WHERE born <= batch_date) AS table_rows
FROM days"""

LOOKUP_RESULTS = f"""{_EMPLOYEES},
lookups AS (
    SELECT DISTINCT write_id, emp_id, emp_dept, emp_name,
           CASE WHEN emp_id IS NULL THEN 'name' WHEN emp_dept IS NULL THEN 'id' ELSE 'key' END AS lookup_by
    FROM employee_writes)
SELECT l.write_id, lookup_by, count(e.emp_id) OVER matches AS row_count,
       (sum(e.emp_salary) OVER matches)::BIGINT AS sum_salary, max(e.emp_salary) OVER matches AS max_salary,
       e.emp_id, e.emp_dept, e.emp_name, e.emp_salary, e.emp_email, e.emp_phone
FROM lookups l LEFT JOIN employees e
    ON CASE lookup_by WHEN 'name' THEN l.emp_name = e.emp_name WHEN 'id' THEN l.emp_id = e.emp_id
                      ELSE l.emp_id = e.emp_id AND l.emp_dept = e.emp_dept END
WINDOW matches AS (PARTITION BY l.write_id)
QUALIFY row_number() OVER (PARTITION BY l.write_id ORDER BY e.emp_id, e.emp_dept) = 1"""

EMPLOYEES_AFTER_EMAIL_RESET = f"""{_EMPLOYEES}
SELECT emp_id, emp_dept, emp_name, emp_salary,
       if(written_at < TIMESTAMPTZ '2025-03-16 00:00:00+00', NULL, emp_email) AS emp_email, emp_phone
FROM employees"""

IDS_AND_NAMES = f"{_EMPLOYEES} SELECT emp_id, emp_name FROM employees"

EMPLOYEES_BY_NAME = f"{ALL_EMPLOYEES} WHERE emp_name = 'Zofemi Dravulek'"

EMPLOYEES_BY_ID = f"{ALL_EMPLOYEES} WHERE emp_id = 2"

EMPLOYEE_BY_KEY = f"{ALL_EMPLOYEES} WHERE emp_id = 1 AND emp_dept = 'Software'"

SIZE_AND_TOP_SALARY = f"{_EMPLOYEES} SELECT count(*) AS row_count, max(emp_salary) AS max_salary FROM employees"

TOP_SALARY = f"{_EMPLOYEES} SELECT max(emp_salary) AS max_salary FROM employees"

SALARY_PER_EMPLOYEE = f"""{_EMPLOYEES}
SELECT emp_id, count(*) AS departments, sum(emp_salary)::BIGINT AS sum_salary FROM employees GROUP BY emp_id"""

SALARY_PER_KEY = f"""{_EMPLOYEES}
SELECT emp_id, emp_dept, sum(emp_salary)::BIGINT AS sum_salary FROM employees GROUP BY emp_id, emp_dept"""

"""HR reports over the staff sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlens.functions.parse import parse_bool, parse_date, parse_money
from sheetlens.operators import cleaning, kpis
from sheetlens.plans import sqltext as q
from sheetlens.plans.orders import normalize_frame
from sheetlens.sources.tables import read_table


def _staff_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows with identical deliveries counted once."""
    return read_table(spark, tables_dir, "staff_rows").dropDuplicates()


def staff_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department: headcount, average salary, attrition rate, rating, age and leave days."""
    staff = normalize_frame(_staff_once(spark, tables_dir))
    return staff.groupBy("department").agg(
        F.count_distinct("employee_id").alias("headcount"),
        F.avg(parse_money("salary")).alias("avg_salary"),
        F.avg(parse_bool("attrition").cast("double")).alias("attrition_rate"),
        F.avg("performance_rating").alias("avg_rating"),
        F.avg("age").cast("double").alias("avg_age"),
        F.avg("leave_days").cast("double").alias("avg_leave_days"),
    )


_STAFF_CLEAN = ", ".join(
    f"{q.clean(c)} AS {c}" if c not in ("upload_id", "age", "performance_rating", "leave_days") else c
    for c in ("employee_id", "upload_id", "full_name", "department", "job_title", "hire_date", "age", "salary",
              "performance_rating", "attrition", "manager", "leave_days", "location")
)

STAFF_KPIS_SQL = f"""WITH s AS (SELECT {_STAFF_CLEAN} FROM (SELECT DISTINCT * FROM staff_rows))
SELECT department, count(DISTINCT employee_id) AS headcount, avg({q.money('salary')}) AS avg_salary,
       avg(CAST({q.boolean('attrition')} AS DOUBLE)) AS attrition_rate, avg(performance_rating) AS avg_rating,
       avg(age) AS avg_age, avg(leave_days) AS avg_leave_days
FROM s GROUP BY department"""


def staff_kpi_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI cards of the staff sheets with salary as the (continuous) headline measure."""
    staff = _staff_once(spark, tables_dir)
    parsed = staff.withColumn("salary", parse_money("salary")).withColumn("hire_date", parse_date("hire_date"))
    cards = kpis.kpi_cards(parsed, "salary", "hire_date", "continuous")
    return cards.select("kpi", "raw_value", "value")


STAFF_KPI_CARDS_SQL = f"""WITH s AS (SELECT * REPLACE ({q.money('salary')} AS salary,
                                        CAST({q.date('hire_date')} AS TIMESTAMP) AS hire_date)
                       FROM (SELECT DISTINCT * FROM staff_rows)),
c AS (SELECT count(*) AS rows, round(100.0 * ({" + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in (
    "employee_id", "upload_id", "full_name", "department", "job_title", "hire_date", "age", "salary",
    "performance_rating", "attrition", "manager", "leave_days", "location"))}) / (count(*) * 13), 2) AS m,
             avg(salary) AS a, median(salary) AS med FROM s),
mo AS (SELECT date_trunc('month', hire_date) AS ms, avg(salary) AS v FROM s WHERE hire_date IS NOT NULL GROUP BY 1),
g AS (SELECT arg_min(v, ms) AS f, arg_max(v, ms) AS l, count(*) AS k FROM mo),
gg AS (SELECT CASE WHEN f = 0 THEN 0.0 ELSE (l - f) / abs(f) * 100 END AS g FROM g WHERE k >= 2)
SELECT 'Records' AS kpi, CAST(rows AS DOUBLE) AS raw_value, format('{{:,}}', rows) AS value FROM c
UNION ALL SELECT 'Data Quality', 100 - m, printf('%.1f%%', 100 - m) FROM c
UNION ALL SELECT 'Average salary', a, printf('%.2f', a) FROM c
UNION ALL SELECT 'Median salary', med, printf('%.2f', med) FROM c
UNION ALL SELECT 'Growth', g, CASE WHEN round(g, 1) >= 0 THEN '▲ ' ELSE '▼ ' END || printf('%.1f%%', abs(g)) FROM gg"""


def staff_cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters of the full cleaning run applied to the staff sheets, one (step, value) row each.

    Dates are filled forward then backward within each sheet in employee order.
    """
    raw = read_table(spark, tables_dir, "staff_rows")
    _, report = cleaning.clean_table(raw, keys=("employee_id", "upload_id"), group_col="upload_id",
                                     order_col="employee_id")
    return spark.createDataFrame(report.as_rows(), "step string, value bigint")

"""DuckDB SQL equivalents of the online school jobs."""

from metricloom.plans.shared_sql import (
    round_half_even_sql,
    normal_p_value_sql,
    t_p_value_sql,
    build_two_sample_summary_sql,
)

POPULATION_CTE = """
population AS (
    SELECT id, grp, EXISTS (FROM active_studs WHERE student_id = id) AS active,
        (SELECT coalesce(sum(rev), 0) FROM stud_checks WHERE student_id = id) AS rev
    FROM (FROM stud_groups UNION SELECT student, test_grp FROM stud_groups_add)
    WHERE id IS NOT NULL AND grp IN ('A', 'B'))"""

_SIDE_COLUMN = "CASE grp WHEN 'A' THEN 1 WHEN 'B' THEN 2 END AS side"

_SUMMARY_CTE = f"""
summary AS (
    SELECT *, (n_1 * mean_1 + n_2 * mean_2) / (n_1 + n_2) AS share,
        CASE WHEN least(n_1, n_2) >= 2 AND share > 0 AND share < 1
            THEN (mean_1 - mean_2) / sqrt(share * (1 - share) * (1 / n_1 + 1 / n_2)) END AS z
    FROM ({build_two_sample_summary_sql("samples")}))"""

PAYMENT_POPULATION = (
    f"WITH {POPULATION_CTE} SELECT id, grp, active, rev::DOUBLE AS rev FROM population"
)

REVENUE_METRICS = f"""
WITH {POPULATION_CTE}
SELECT grp, count(*) AS students, count(*) FILTER (rev > 0) AS payers,
    avg((rev > 0)::INT) AS conversion, avg(rev) AS arpu, avg(rev) FILTER (rev > 0) AS arppu
FROM population WHERE active GROUP BY grp"""

INACTIVE_PAYERS = f"""
WITH {POPULATION_CTE}
SELECT count(*) AS students, count(DISTINCT id) / nullif(students, 0) AS id_uniqueness,
    count(*) FILTER (rev > 0) AS payers,
    count(*) FILTER (rev > 0 AND NOT active) AS inactive_payers,
    {round_half_even_sql("100 * inactive_payers", "payers")} / 100 AS inactive_share
FROM population"""

PAYMENT_EXPERIMENT = f"""
WITH {POPULATION_CTE},
samples AS (
    SELECT unnest(['arpu', 'arppu', 'conversion']) AS label, {_SIDE_COLUMN},
        unnest([rev, CASE WHEN rev > 0 THEN rev END, (rev > 0)::INT])::DOUBLE AS x
    FROM (SELECT grp, rev FROM population WHERE active UNION ALL SELECT NULL, NULL)),
{_SUMMARY_CTE},
tests AS (
    SELECT label, 'levene' AS test, levene_t * levene_t AS statistic,
        {t_p_value_sql("levene_t", "pooled_df")} AS p_value FROM summary WHERE label <> 'conversion'
    UNION ALL SELECT label, 'student', student_t, {t_p_value_sql("student_t", "pooled_df")}
        FROM summary WHERE label <> 'conversion'
    UNION ALL SELECT label, 'z', z, {normal_p_value_sql("z")} FROM summary WHERE label = 'conversion')
SELECT label AS metric, test, n_1 AS n_a, n_2 AS n_b, mean_1 AS mean_a, mean_2 AS mean_b,
    statistic, p_value, p_value < 0.05 AS significant
FROM summary JOIN tests USING (label)"""

REVENUE_HISTOGRAM = f"""
WITH {POPULATION_CTE},
students AS (
    SELECT *, min(cents) OVER everyone AS low, max(cents) OVER everyone - low AS span FROM (
        SELECT 'active' AS population, grp, (100 * rev)::BIGINT AS cents
        FROM population WHERE active
        UNION ALL SELECT 'payers', grp, (100 * rev)::BIGINT
        FROM population WHERE active AND rev > 0)
    WINDOW everyone AS (PARTITION BY population))
SELECT population, grp, least(49, coalesce(50 * (cents - low) // nullif(span, 0), 0))::INT AS bin,
    (min(low) + bin * min(span) / 50) / 100 AS bin_low,
    (min(low) + (bin + 1) * min(span) / 50) / 100 AS bin_high, count(*) AS students
FROM students GROUP BY 1, 2, 3"""

PAYMENT_TESTS_BY_SUBJECT = f"""
WITH {POPULATION_CTE},
spending AS (
    SELECT s.subject, {_SIDE_COLUMN},
        (SELECT coalesce(sum(c.rev), 0) FROM stud_checks c
            WHERE c.student_id = p.id AND c.subject = s.subject) AS spent
    FROM (SELECT DISTINCT subject FROM stud_checks WHERE subject IS NOT NULL) s
    LEFT JOIN population p ON active),
samples AS (
    SELECT struct_pack(subject, metric := 'arpu') AS label, side, spent::DOUBLE AS x FROM spending
    UNION ALL SELECT struct_pack(subject, metric := 'paid'), side, (spent > 0)::INT FROM spending),
{_SUMMARY_CTE}
SELECT a.label.subject, a.n_1 AS n_a, a.n_2 AS n_b,
    coalesce(round(b.mean_1 * b.n_1), 0)::BIGINT AS payers_a,
    coalesce(round(b.mean_2 * b.n_2), 0)::BIGINT AS payers_b,
    a.mean_1 AS arpu_a, a.mean_2 AS arpu_b, b.z, {normal_p_value_sql("b.z")} AS z_p_value,
    a.student_t AS t, {t_p_value_sql("a.student_t", "a.pooled_df")} AS t_p_value
FROM summary a JOIN summary b ON a.label.subject = b.label.subject
WHERE a.label.metric = 'arpu' AND b.label.metric = 'paid'"""

DILIGENT_STUDENTS = """
SELECT st_id, count(*) AS correct_answers
FROM peas WHERE correct GROUP BY 1 HAVING count(*) >= 20"""

DILIGENT_STUDENTS_MONTHLY = """
SELECT month_start, count(*) AS students, count(*) FILTER (solved >= 20) AS diligent_students
FROM (
    SELECT date_trunc('month', attempted_at)::DATE AS month_start, st_id,
        count(*) FILTER (correct) AS solved
    FROM peas WHERE attempted_at IS NOT NULL GROUP BY ALL)
GROUP BY 1"""


def _percent_sql(numerator: str, denominator: str) -> str:
    return f"floor(10000 * {numerator} / nullif({denominator}, 0) + 0.5) / 100"


TRIAL_FUNNEL_METRICS = f"""
WITH students AS (
    SELECT grp, (SELECT count(*) FROM peas WHERE st_id = id AND correct) AS solved,
        (SELECT count(*) FROM peas WHERE st_id = id AND correct AND subject = 'Math')
            AS solved_math,
        EXISTS (FROM stud_checks WHERE student_id = id) AS bought,
        EXISTS (FROM stud_checks WHERE student_id = id AND subject = 'Math') AS bought_math,
        (SELECT coalesce(sum(rev), 0) FROM stud_checks WHERE student_id = id) AS spent
    FROM (SELECT DISTINCT id, grp FROM stud_groups WHERE id IS NOT NULL AND grp IS NOT NULL))
SELECT grp, count(*) AS students, count(*) FILTER (solved >= 10) AS active_students,
    count(*) FILTER (solved_math >= 2) AS math_active, count(*) FILTER (bought) AS buyers,
    count(*) FILTER (bought_math) AS math_buyers, sum(spent)::DOUBLE AS revenue,
    revenue / count(*) AS arpu, revenue / nullif(active_students, 0) AS arpau,
    {_percent_sql("buyers", "count(*)")} AS cr, {_percent_sql("buyers", "active_students")} AS cr_active,
    {_percent_sql("math_buyers", "math_active")} AS cr_math
FROM students GROUP BY grp"""

"""DuckDB reference query for the expected roster once all late files have arrived."""

STREAM_ASSIGNMENT_MERGE = """
SELECT id, grp, first(file_no ORDER BY file_no NULLS FIRST) AS first_file_no,
    count(*) OVER (PARTITION BY id) = 2 AS in_both_arms
FROM (SELECT *, NULL::INT AS file_no FROM stud_groups UNION ALL FROM stud_groups_add)
WHERE id IS NOT NULL AND grp IN ('A', 'B') GROUP BY id, grp"""

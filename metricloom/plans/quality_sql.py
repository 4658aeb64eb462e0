"""DuckDB SQL equivalents of the data quality checks."""

from metricloom.plans.quality import JOIN_KEYS, PROFILED_TABLES

KEY_UNIQUENESS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{key}' AS column_name, count(*) AS total_rows,
        count({key}) AS non_null_keys, count(DISTINCT {key}) AS distinct_keys,
        distinct_keys / nullif(non_null_keys, 0) AS uniqueness,
        (SELECT count(*) FROM {table} WHERE {key} IS NOT NULL
            GROUP BY {key} ORDER BY 1 DESC LIMIT 1) AS max_repeats
    FROM {table}""" for table, key in JOIN_KEYS.items())

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT table_name, column_name, ordinal_position::INT AS position,
        CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
        total_rows, non_null_rows,
        (total_rows - non_null_rows) / nullif(total_rows, 0) AS null_share
    FROM (UNPIVOT (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM {table})
        ON COLUMNS(* EXCLUDE total_rows) INTO NAME column_name VALUE non_null_rows)
    JOIN information_schema.columns USING (column_name) WHERE table_name = '{table}'"""
    for table in PROFILED_TABLES
)

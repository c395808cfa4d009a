"""The quality jobs' results in DuckDB SQL, written for clarity; the tests compare the two."""

from fieldmarts.functions.sql import finite, union_all
from fieldmarts.plans.quality.checks import (
    KEYED_TABLES,
    MEASURES,
    TYPED_TABLES,
    WELL_TABLES,
)
from fieldmarts.schemas import RAW_TABLES, WELLS, Table


def _violations_sql(table: Table, column: str, rule: str, condition: str) -> str:
    return f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name,
           count(*) AS checked_rows, count(*) FILTER ({condition}) AS violations
    FROM {table.name}
    """


def _valid_rows_sql(table: Table) -> str:
    rules = [
        f"coalesce(length({name}), 0) <= {limit}"
        for name, limit in table.max_lengths.items()
    ]
    if table.names_a_well:
        rules.append(
            f"(well_id IS NULL OR well_id IN (SELECT well_id FROM ({_valid_rows_sql(WELLS)})))"
        )
    first = f"QUALIFY well_id IS NULL OR id = min(id) OVER (PARTITION BY {', '.join(table.unique)})"
    return f"SELECT * FROM {table.name} WHERE {' AND '.join(rules)} {first if table.unique else ''}"


CHECK_UNIQUE = union_all(f"""
    SELECT '{table.name}' AS table_name, '{",".join(key)}' AS key_columns,
           concat_ws('|', {", ".join(key)}) AS key_value, count(*) AS copies
    FROM {table.name} WHERE {" AND ".join(f"{name} IS NOT NULL" for name in key)}
    GROUP BY {", ".join(key)} HAVING count(*) > 1
    """ for table in KEYED_TABLES for key in ([table.key], table.unique) if key)

CHECK_REFERENCES = union_all(f"""
    SELECT '{table.name}' AS table_name, well_id, count(*) AS orphan_rows FROM {table.name}
    WHERE well_id IS NOT NULL AND well_id NOT IN (SELECT well_id FROM wells) GROUP BY well_id
    """ for table in WELL_TABLES)

CHECK_COLUMNS = union_all(
    statement
    for table in TYPED_TABLES
    for statement in (
        *(
            _violations_sql(table, name, "not_null", f"{name} IS NULL")
            for name in table.required
        ),
        *(
            _violations_sql(table, name, "max_length", f"length({name}) > {n}")
            for name, n in table.max_lengths.items()
        ),
    )
)

COLUMN_STATS = union_all(f"""
    SELECT '{table.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count(x) AS missing_count, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
           median(x) AS median_value
    FROM (SELECT {finite(f"CAST({name} AS DOUBLE)")} AS x FROM {table.name})
    """ for table, names in MEASURES for name in names)

RAW_TABLES_LOAD = union_all(f"""
    SELECT '{table.name}' AS table_name, count(*) AS loaded_rows,
           (SELECT count(*) FROM {table.name}) - count(*) AS rejected_rows,
           {" + ".join(f"count(*) - count({name})" for name in table.columns)} AS null_cells
    FROM ({_valid_rows_sql(table)})
    """ for table in RAW_TABLES)

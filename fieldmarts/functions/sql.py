"""DuckDB equivalents of the column functions, used in each job's reference SQL."""


def finite(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def finite_columns(*columns: str) -> str:
    return ", ".join(f"{finite(column)} AS {column}" for column in columns)


def hours_between(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 3600e6"


def percent_of_day(minutes: str) -> str:
    return f"round_even(CAST({minutes} AS DOUBLE) / 1440 * 100, 2)"


def z_score(column: str) -> str:
    return (
        f"({column} - avg({column}) OVER ()) / nullif(stddev_samp({column}) OVER (), 0)"
    )


def union_all(statements) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)

"""Slow, pure-Python reference implementations of queries that SQL cannot express. They share no library code."""

from collections import defaultdict


def expected(compute):
    """Mark a function as computing, from the input tables, the expected rows of the query of the same name."""
    compute.is_query = True
    return compute


def group_rows(rows, *keys) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def events(rows, time_column: str, id_column: str) -> list[dict]:
    """Deduplicate rows by id and sort them by event time, then id."""
    return sorted(
        {row[id_column]: row for row in rows}.values(),
        key=lambda r: (r[time_column], r[id_column]),
    )


def only(row: dict, *columns: str) -> dict:
    return {column: row[column] for column in columns}

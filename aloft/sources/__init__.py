"""Reading inputs and writing stage tables."""

from aloft.sources.tables import (
    literal_table,
    read_lookup_csv,
    read_partitions,
    read_table,
    run_sql,
    stage_path,
    table,
    write_stage,
)

__all__ = [
    "literal_table",
    "read_lookup_csv",
    "read_partitions",
    "read_table",
    "run_sql",
    "stage_path",
    "table",
    "write_stage",
]

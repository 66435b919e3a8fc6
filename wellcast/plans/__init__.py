"""Jobs: each takes a session and the folder holding the tables, runs one
report or pipeline over all stations and returns its result DataFrame.

Reference SQL (DuckDB dialect) for many jobs sits beside this module as
``<job>.sql``; ``reference_sql(name)`` returns it as one runnable statement.
"""

from wellcast.plans.sql import reference_sql, reference_sql_names

__all__ = ["reference_sql", "reference_sql_names"]

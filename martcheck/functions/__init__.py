"""Column expressions used across the jobs. All are built-in Spark functions (JVM side)."""

from martcheck.functions.dates import strict_date
from martcheck.functions.rows import render_row
from martcheck.functions.seeded import seeded_hash, random_int, random_date, random_choice

__all__ = ["strict_date", "render_row", "seeded_hash", "random_int", "random_date", "random_choice"]

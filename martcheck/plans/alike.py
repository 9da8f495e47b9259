"""Evaluating checks together that differ only in the numbers their queries look for.

Suites often hold thousands of checks such as ``select count(*) from t where account_num = 17``, each for another
number. Run one by one, each reads its tables again. Here the numbers of all checks of one shape become a table, and
every side is one lateral join of that table with the common query, so that the tables are read once for all of them.

Only whole terms ``column = number`` and ``column between number and number`` of a condition are taken as such numbers.
Statements that Spark can't run in this form are left to be run one by one, and so is every check without a clear verdict.

The order of rows is lost in a lateral join. Statements that look up rows of one table and sort them are therefore
recognised as a whole (:func:`lookup_of`): their rows meet the numbers in a plain join and are numbered per check.
"""

from __future__ import annotations

import re
from itertools import product
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from martcheck.operators import check_constants, check_counts, check_rows
from martcheck.operators.compare import DIFFERENCE_COLUMNS
from martcheck.operators.verdict import FAIL, PASS, VERDICT_COLUMNS

#: From how many checks of one shape on they are evaluated together.
LEAST_ALIKE = 16

KEY = "check_no"
_NUMBERS = "numbers_sought"
_END = r"(?=\s*(?:\)|and\b|order\b|group\b|\Z))"
_TERM = re.compile(
    r"'[^']*'|(?P<start>\b(?:where|and)\s+[\w.]+\s*(?:=|\bbetween\b)\s*)(?P<first>\d{1,9})\b(?:(?P<link>\s+and\s+)(?P<last>\d{1,9})\b)?" + _END,
    re.IGNORECASE)
_UNCLEAR = re.compile(r"--|/\*|[\\\"`]")

_NAME = r"[a-z_]\w*(?:\.\w+)?"
_NAMES = rf"{_NAME}(?:\s*,\s*{_NAME})*"
_CONDITION = rf"{_NAME}\s*(?:>?=\s*\d{{1,9}}|=\s*'[^']*'|\bin\s*\(\s*\d{{1,9}}(?:\s*,\s*\d{{1,9}})*\s*\))"
_LOOKUP = re.compile(
    rf"\s*select\s+(?P<columns>\*|{_NAMES})\s+from\s+(?P<table>{_NAME}(?:\s+\w+)?)\s+where\s+"
    rf"(?P<conditions>{_CONDITION}(?:\s+and\s+{_CONDITION})*)\s+order\s+by\s+(?P<order>{_NAMES})(?:\s+limit\s+(?P<limit>\d{{1,4}}))?\s*",
    re.IGNORECASE | re.ASCII)


class Lookup(NamedTuple):
    """A statement that looks up rows of a table by numbers and sorts them, without those numbers."""

    columns: str
    table: str
    fixed: tuple[str, ...]  # conditions on texts
    equal: tuple[str, ...]  # columns that equal one of the numbers given for them
    least: str | None  # the column that has a least value instead
    order: str
    limit: int | None


def shape_of(sql: str) -> tuple[str, list[str]]:
    """``sql`` with the numbers it looks for replaced by columns, and those numbers."""
    numbers: list[str] = []

    def column(number: str) -> str:
        numbers.append(number)
        return f"{_NUMBERS}.n{len(numbers)}"

    def replaced(term: re.Match) -> str:
        if term["start"] is None or (term["link"] is None) == term["start"].rstrip().lower().endswith("between"):
            return term[0]
        return term["start"] + column(term["first"]) + (term["link"] + column(term["last"]) if term["link"] else "")

    return (sql, []) if _UNCLEAR.search(sql) else (_TERM.sub(replaced, sql.strip()), numbers)


def lookup_of(sql: str) -> tuple[Lookup, list[list[int]]] | None:
    """The lookup that ``sql`` is and the numbers for each of its columns, or None for other statements.

    A least value is taken only as the one number of a statement with a limit: other rows from some value on are too many
    to be held for each check.
    """
    found = None if _UNCLEAR.search(sql) else _LOOKUP.fullmatch(sql)
    if not found:
        return None
    fixed, equal, least, numbers = [], [], [], []
    for condition in re.finditer(_CONDITION, found["conditions"], re.IGNORECASE | re.ASCII):
        column, rest = re.match(rf"({_NAME})(.*)", condition[0], re.IGNORECASE | re.ASCII | re.DOTALL).groups()
        if "'" in rest:
            fixed.append(condition[0])
        else:
            (least if ">" in rest else equal).append(column)
            numbers.append([*dict.fromkeys(map(int, re.findall(r"\d+", rest)))])
    limit = int(found["limit"]) if found["limit"] else None
    if not numbers or least and (len(numbers) > 1 or not limit):
        return None
    return Lookup(found["columns"], found["table"], tuple(fixed), tuple(equal), *(least or [None]), found["order"], limit), numbers


def _looked_up(spark: SparkSession, lookup: Lookup, numbers: list[list[list[int]]]) -> DataFrame:
    """The rows that the lookup returns for each check's numbers, after the check's place in the list and the row's
    position."""
    columns = [lookup.least] if lookup.least else lookup.equal
    names = [f"n{i}" for i in range(len(columns))]
    keys = ", ".join(f"{c} AS {n}" for c, n in zip(columns, names))
    rows = spark.sql(f"SELECT {keys}, struct({lookup.columns}) AS found, struct({lookup.order}) AS place "
                     f"FROM {lookup.table} WHERE {' AND '.join(lookup.fixed) or 'true'}")
    sought = spark.createDataFrame([(i, *each) for i, own in enumerate(numbers) for each in product(*own)],
                                   ", ".join(f"{c} int" for c in [KEY, *[f"sought_{n}" for n in names]]))
    if lookup.least:
        if not isinstance(rows.schema["n0"].dataType, (IntegerType, LongType)):
            raise ValueError(f"{lookup.least} holds no whole numbers")
        # Between two neighbouring least values, only the first rows can be among the first ones of any check.
        bounds = sorted({own[0][0] for own in numbers})
        parts = Bucketizer(splits=[float("-inf"), *map(float, bounds), float("inf")], inputCol="n0", outputCol="part")
        rows = parts.transform(rows.where(F.col("n0") >= bounds[0]))
        rows = _first(rows, "part", lookup.limit)
        meet = F.col("n0") >= F.col("sought_n0")
    else:
        meet = [F.col(n) == F.col(f"sought_{n}") for n in names]
    return _first(rows.join(F.broadcast(sought), meet), KEY, lookup.limit).select(KEY, "pos", "found.*")


def _first(rows: DataFrame, key: str, limit: int | None) -> DataFrame:
    """The first rows of each key by ``place``, numbered as ``pos``."""
    numbered = rows.withColumn("pos", F.row_number().over(Window.partitionBy(key).orderBy("place")))
    return numbered if limit is None else numbered.where(F.col("pos") <= limit)


def _found(spark: SparkSession, shape: str, numbers: list[list[str]]) -> DataFrame:
    """The rows of the query for each check's numbers, after the check's place in the list."""
    rows = ", ".join(f"({', '.join([str(i), *own])})" for i, own in enumerate(numbers))
    columns = ", ".join([KEY, *[f"n{i + 1}" for i in range(len(numbers[0]))]])
    return spark.sql(f"SELECT {_NUMBERS}.{KEY}, found.* FROM VALUES {rows} AS {_NUMBERS}({columns}) JOIN LATERAL ({shape}\n) AS found")


def _without_rows(kind: str, n_expected: int) -> tuple | None:
    """The verdict of a check of ``kind`` whose queries return no row."""
    if kind == "counts":
        return None
    if kind != "constants":
        return (PASS, None, 0, 0, 0, 0, None, None, None, None)
    if n_expected == 0:
        return (PASS, None, 0, 0, None, None, None, None, None, None)
    return (FAIL, "ROW_MISMATCH", 0, n_expected, None, None, f"0 rows returned, {n_expected} expected", None, None, None)


def verdicts_together(spark: SparkSession, kind: str, source: tuple[str | Lookup, list[list]],
                      target: tuple[str, list[list[str]]] | DataFrame, n_expected: list[int] | None = None) -> list[tuple | None]:
    """One verdict per check of ``kind``, or None for a check to be run on its own.

    ``source`` and ``target`` hold a shape and each check's numbers. The target of constants is a table of expected rows
    (``check_no, pos, fields``), of which each check has ``n_expected``: one at most, or any number where the source is a lookup.
    """
    if kind == "constants":
        if isinstance(source[0], Lookup):
            actual = _looked_up(spark, *source)
        else:
            found = _found(spark, *source)
            found = found.toDF(*[f"c{i}" for i in range(len(found.columns))])
            actual = found.select("c0", F.lit(1).alias("pos"), *found.columns[1:])
        verdicts = check_constants(actual, target, key=KEY)
    elif kind == "counts":
        verdicts = check_counts(_found(spark, *source), _found(spark, *target), key=KEY)
    else:
        verdicts = check_rows(_found(spark, *source), _found(spark, *target), "set", key=KEY)
    rows = {r[KEY]: r.asDict() for r in verdicts.collect()}  # one row per check
    columns = [*VERDICT_COLUMNS, "reason", *DIFFERENCE_COLUMNS]
    counts = n_expected or [0] * len(source[1])
    return [tuple(rows[i].get(c) for c in columns) if i in rows else _without_rows(kind, n) for i, n in enumerate(counts)]

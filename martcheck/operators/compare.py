"""Reconciliation checks as Spark plans.

Every check returns a lazy one-row DataFrame with the verdict columns of
:mod:`martcheck.operators.verdict`. Nothing is collected: the comparison itself runs as
aggregations on the cluster, and the verdict row is the only thing that ever reaches the
driver when a caller shows or collects it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martcheck.operators.verdict import ERROR, FAIL, PASS, VERDICT_SCHEMA, error_verdict, verdict_columns

#: Where a query first differs from its expected rows; see :func:`check_constants`.
DIFFERENCE_COLUMNS = ["pos", "actual_row", "expected_row"]

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, _INTEGRAL) or (isinstance(dtype, T.DecimalType) and dtype.scale == 0)


def _positional(df: DataFrame) -> DataFrame:
    """Rename columns by position (``col_1``, ``col_2``, ...), which also copes with duplicates."""
    if not df.columns:
        return df.select(F.lit(0).alias("col_1"))
    return df.toDF(*[f"col_{i + 1}" for i in range(len(df.columns))])


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------------------------------------
# Counts


def check_counts(source: DataFrame, target: DataFrame, key: str | None = None) -> DataFrame:
    """Pass when both queries yield the same integer.

    Each side's value is the single column of its first row, compared as a 64-bit integer, so
    counts above 32 bits compare correctly. A side is valid only when that first row exists and
    holds exactly one non-NULL value of an integer type; otherwise the check is an ERROR with
    code BAD_INPUT, and only the valid side reports its value.

    With ``key``, the name of the first column of both, one verdict row is returned per key value for which each side
    has exactly one row.
    """
    spark = source.sparkSession
    k = [F.col(key)] if key else []
    sides = []
    statically_ok = []
    for side, df in ((0, source), (1, target)):
        ok = len(df.columns) == len(k) + 1 and _is_integral(df.schema.fields[-1].dataType)
        statically_ok.append(ok)
        if ok:
            rows = df.toDF(key, "v") if key else df.toDF("v").limit(1)
            sides.append(rows.select(*k, F.lit(side).alias("side"), F.col("v").try_cast("bigint").alias("v")))
    if not sides:
        return error_verdict(spark, "BAD_INPUT", "neither side yields one integer column")
    agg = _union_all(sides).groupBy(*k).agg(
        F.count_if(F.col("side") == 0).alias("sn"),
        F.max(F.when(F.col("side") == 0, F.col("v"))).alias("sv"),
        F.count_if(F.col("side") == 1).alias("tn"),
        F.max(F.when(F.col("side") == 1, F.col("v"))).alias("tv"),
    )
    if key:
        agg = agg.where("sn = 1 AND tn = 1")
    s_ok = F.lit(statically_ok[0]) & (F.col("sn") > 0) & F.col("sv").isNotNull()
    t_ok = F.lit(statically_ok[1]) & (F.col("tn") > 0) & F.col("tv").isNotNull()
    sv = F.when(s_ok, F.col("sv"))
    tv = F.when(t_ok, F.col("tv"))
    status = F.when(~s_ok | ~t_ok, F.lit(ERROR)).when(F.col("sv") == F.col("tv"), F.lit(PASS)).otherwise(F.lit(FAIL))
    code = F.when(~s_ok | ~t_ok, F.lit("BAD_INPUT")).when(F.col("sv") == F.col("tv"), F.lit(None)).otherwise(
        F.lit("COUNT_MISMATCH"))
    reason = F.when(~s_ok, F.lit("source does not yield one integer")) \
        .when(~t_ok, F.lit("target does not yield one integer")) \
        .when(F.col("sv") != F.col("tv"),
              F.format_string("source %d differs from target %d", F.col("sv"), F.col("tv")))
    return agg.select(*k, *verdict_columns(status, code, sv, tv, F.lit(None), F.lit(None), reason))


# ---------------------------------------------------------------------------------------------
# Rows


def _side_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per distinct row of either side: how many copies each side has.

    Each side is grouped on its own first (which also drops any ORDER BY of the side's query
    and collapses repeated rows before the shuffle), the two are unioned by position and
    grouped again. NULL equals NULL, as in grouping.
    """
    s, t = _positional(source), _positional(target)
    cols = s.columns
    keys = [F.col(c) for c in cols]
    s_counts = s.groupBy(*keys).agg(F.count(F.lit(1)).alias("source_count")).withColumn(
        "target_count", F.lit(0).cast("bigint"))
    t_counts = t.groupBy(*keys).agg(F.count(F.lit(1)).alias("target_count")).select(
        *cols, F.lit(0).cast("bigint").alias("source_count"), "target_count")
    return s_counts.union(t_counts).groupBy(*keys).agg(
        F.sum("source_count").alias("source_count"), F.sum("target_count").alias("target_count"))


def _column_count_error(source: DataFrame, target: DataFrame) -> DataFrame:
    counts = source.select(F.lit(0).alias("side")).unionByName(target.select(F.lit(1).alias("side"))).agg(
        F.count_if(F.col("side") == 0).alias("sv"), F.count_if(F.col("side") == 1).alias("tv"))
    reason = F.lit(f"source has {len(source.columns)} columns, target has {len(target.columns)}")
    return counts.select(*verdict_columns(F.lit(ERROR), F.lit("NUM_COLUMNS_MISMATCH"), F.col("sv"),
                                          F.col("tv"), F.lit(None), F.lit(None), reason))


def diff_rows(source: DataFrame, target: DataFrame, mode: str = "set") -> DataFrame:
    """The rows that differ between two queries, with their copy counts on each side.

    Columns are ``col_1 .. col_n`` (matched by position) plus ``source_count`` and
    ``target_count``. In ``set`` mode a row is listed when one side lacks it entirely; in
    ``bag`` mode also when the two sides hold different numbers of copies.
    """
    if len(source.columns) != len(target.columns):
        raise ValueError(f"source has {len(source.columns)} columns, target has {len(target.columns)}")
    counts = _side_counts(source, target)
    if mode == "set":
        return counts.where((F.col("source_count") == 0) | (F.col("target_count") == 0))
    if mode == "bag":
        return counts.where(F.col("source_count") != F.col("target_count"))
    raise ValueError("mode must be 'set' or 'bag'")


def check_rows(source: DataFrame, target: DataFrame, mode: str = "set", key: str | None = None) -> DataFrame:
    """Pass when two queries return the same rows.

    Columns match by position; names and row order are ignored; NULL equals NULL. ``set`` mode
    ignores repeats and counts distinct rows found on one side only; ``bag`` mode matches copy
    for copy and counts surplus copies. ``source_value`` and ``target_value`` are the row counts
    of each side, repeats included. Unequal column counts are an ERROR (NUM_COLUMNS_MISMATCH).

    With ``key``, the name of the first column of both, one verdict row is returned per key value present on either
    side; column counts must be equal then.
    """
    if mode not in ("set", "bag"):
        raise ValueError("mode must be 'set' or 'bag'")
    if len(source.columns) != len(target.columns):
        if key:
            raise ValueError(f"source has {len(source.columns)} columns, target has {len(target.columns)}")
        return _column_count_error(source, target)
    sc, tc = F.col("source_count"), F.col("target_count")
    if mode == "set":
        s_only = F.count_if((sc > 0) & (tc == 0))
        t_only = F.count_if((tc > 0) & (sc == 0))
    else:
        s_only = F.coalesce(F.sum(F.greatest(sc - tc, F.lit(0))), F.lit(0))
        t_only = F.coalesce(F.sum(F.greatest(tc - sc, F.lit(0))), F.lit(0))
    k = [F.col("col_1").alias(key)] if key else []
    agg = _side_counts(source, target).groupBy(*k).agg(
        F.coalesce(F.sum(sc), F.lit(0)).alias("sv"), F.coalesce(F.sum(tc), F.lit(0)).alias("tv"),
        s_only.alias("so"), t_only.alias("to"))
    same = (F.col("so") == 0) & (F.col("to") == 0)
    unit = "distinct rows" if mode == "set" else "surplus copies"
    reason = F.when(~same, F.format_string(f"%d {unit} only in source, %d only in target",
                                           F.col("so"), F.col("to")))
    return agg.select(*([key] if key else []), *verdict_columns(
        F.when(same, F.lit(PASS)).otherwise(F.lit(FAIL)),
        F.when(same, F.lit(None)).otherwise(F.lit("ROW_MISMATCH")),
        F.col("sv"), F.col("tv"), F.col("so"), F.col("to"), reason))


# ---------------------------------------------------------------------------------------------
# Schema


def check_schema(contract: DataFrame, actual: DataFrame, key: str | None = None) -> DataFrame:
    """Pass when a schema contract and a table hold the same (name, type) pairs in any order.

    ``contract`` has ``col_name``, ``data_type`` and ``valid`` (false for a line without exactly
    two fields); ``actual`` has ``col_name`` and ``data_type``. Names and types compare trimmed
    and without case. A malformed line or a name given twice is an ERROR with code BAD_INPUT.
    ``source_value`` and ``target_value`` count entries; ``source_only`` and ``target_only`` count
    pairs on one side only.

    With ``key``, both inputs carry that column and one verdict row is returned per key value
    present on either side, so many contracts are checked in one job.
    """
    k = [F.col(key)] if key else []

    def norm(c: str) -> Column:
        return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))

    c = contract.select(*k, norm("col_name").alias("n"), norm("data_type").alias("t"),
                        F.coalesce(F.col("valid"), F.lit(False)).alias("ok"), F.lit(0).alias("side"))
    a = actual.select(*k, norm("col_name").alias("n"), norm("data_type").alias("t"),
                      F.lit(True).alias("ok"), F.lit(1).alias("side"))
    pairs = c.unionByName(a).groupBy(*k, "n", "t").agg(
        F.count_if(F.col("side") == 0).alias("sc"),
        F.count_if(F.col("side") == 1).alias("tc"),
        F.count_if((F.col("side") == 0) & ~F.col("ok")).alias("bad"))
    agg_cols = [
        F.sum("sc").alias("sv"), F.sum("tc").alias("tv"),
        F.count_if((F.col("sc") > 0) & (F.col("tc") == 0)).alias("so"),
        F.count_if((F.col("tc") > 0) & (F.col("sc") == 0)).alias("to"),
        F.sum("bad").alias("bad"),
        F.count_distinct(F.when(F.col("sc") > 0, F.col("n"))).alias("names"),
    ]
    agg = pairs.groupBy(*k).agg(*agg_cols) if key else pairs.agg(*agg_cols)
    bad = (F.col("bad") > 0) | (F.col("names") < F.col("sv"))
    same = (F.col("so") == 0) & (F.col("to") == 0)
    status = F.when(bad, F.lit(ERROR)).when(same, F.lit(PASS)).otherwise(F.lit(FAIL))
    code = F.when(bad, F.lit("BAD_INPUT")).when(same, F.lit(None)).otherwise(F.lit("SCHEMA_MISMATCH"))
    reason = F.when(F.col("bad") > 0, F.lit("a contract line does not hold exactly two fields")) \
        .when(bad, F.lit("a column is named twice in the contract")) \
        .when(~same, F.format_string("%d contract pairs missing from the table, %d table pairs not in the contract",
                                     F.col("so"), F.col("to")))
    return agg.select(*k, *verdict_columns(status, code, F.coalesce(F.col("sv"), F.lit(0)),
                                           F.coalesce(F.col("tv"), F.lit(0)), F.col("so"), F.col("to"),
                                           reason))


# ---------------------------------------------------------------------------------------------
# Constants


def _expected_value(field: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """The expected text ``field`` read as ``dtype``, and whether it failed to convert.

    The lower-case token ``null`` means NULL. Nested values are compared as their JSON text.
    """
    is_null = field == F.lit("null")
    if isinstance(dtype, (T.StringType, T.ArrayType, T.MapType, T.StructType)):
        value, out_type = field, T.StringType()
    else:
        value, out_type = field.try_cast(dtype), dtype
    failed = field.isNull() | (~is_null & value.isNull())
    return F.when(is_null, F.lit(None).cast(out_type)).otherwise(value), failed


def _comparable(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(col)
    return col


def typed_expected_rows(expected: DataFrame, schema: T.StructType, *keep: Column) -> DataFrame:
    """Expected rows (``pos``, ``fields``) read with the types of ``schema``.

    Returns ``pos``, the columns to ``keep``, ``col_1 .. col_n`` and ``bad``: true when the field count is wrong or
    a field does not convert to its column's type.
    """
    n = len(schema.fields)
    fields = F.col("fields")
    cols, failures = [], [F.size(fields) != F.lit(n)]
    for i, f in enumerate(schema.fields):
        value, failed = _expected_value(F.get(fields, i), f.dataType)
        cols.append(value.alias(f"col_{i + 1}"))
        failures.append(failed)
    bad = reduce(lambda a, b: a | b, failures)
    return expected.select("pos", *keep, *cols, bad.alias("bad"))


def evaluated_count(df: DataFrame) -> DataFrame:
    """The number of rows of ``df`` as ``n``, counted with every column computed: a plain count drops the
    columns, and a value that cannot be computed would go unnoticed."""
    values = [_comparable(F.col(f"col_{i + 1}"), f.dataType) for i, f in enumerate(df.schema.fields)]
    nothing = F.sum(F.pmod(F.xxhash64(F.lit(0), *values), F.lit(1)))
    return _positional(df).agg((F.count(F.lit(1)) + F.coalesce(nothing, F.lit(0))).alias("n"))


def check_constants(actual: DataFrame, expected: DataFrame, ordered: bool = True,
                    n_expected: int | None = None, count_all: bool = True, key: str | None = None) -> DataFrame:
    """Check a query against expected rows given as text fields.

    ``expected`` has ``pos`` (1-based) and ``fields`` (array of text). Each field is read as the
    type of the matching actual column (so ``5300`` equals a double 5300.0); the lower-case
    token ``null`` is NULL; a field that will not convert, or a wrong field count, never matches.

    ``ordered=True`` passes when the query returns as many rows as expected and each equals the
    expected row at the same position, NULL equal to NULL. Positions come from ``limit(n)`` on
    the query as written, so a sorted query keeps its order (a sort under a limit is planned as a
    distributed top-n); at most ``n`` rows are compared. ``source_only`` and ``target_only`` are
    NULL. When both have as many rows, ``pos``, ``actual_row`` and ``expected_row`` give the first
    position that differs and both rows there as text, fields joined by commas. ``ordered=False`` matches rows copy for copy in any order and reports surplus copies.
    ``n_expected``, when the caller already knows it, is the number of expected rows; otherwise
    they are counted here. Without ``count_all`` an ordered check runs the query once instead of twice and stops
    counting one row after the expected ones: the verdict is whole if ``source_value`` is at most ``target_value``.

    With ``key``, the name of the first column of ``actual`` and of a column of ``expected``, an ordered check returns one
    verdict row per key value that ``actual`` has rows for. The second column of ``actual`` is then the row's position.
    """
    schema = T.StructType(actual.schema.fields[2:]) if key else actual.schema
    n_cols = len(schema.fields)
    if not ordered:
        typed = typed_expected_rows(expected, schema)
        act = _positional(actual).withColumn("bad", F.lit(False))
        exp = typed.drop("pos")
        if n_cols == 0:
            exp = exp.select(F.lit(0).alias("col_1"), "bad")
        return check_rows(act, exp, mode="bag")

    if n_expected is None and not key:
        n_expected = expected.count()
    # One partition, so that ids are positions: Spark drops a limit that a query can't exceed.
    if key:
        act = actual.toDF(key, "a_pos", *[f"col_{i + 1}" for i in range(n_cols)])
    else:
        act = _positional(actual).limit(n_expected + 1).coalesce(1).withColumn(
            "a_pos", F.monotonically_increasing_id() + 1)
    exp = typed_expected_rows(expected, schema, F.array_join("fields", ",").alias("e_line"),
                              *([F.col(key).alias("e_key")] if key else [])).withColumnRenamed("pos", "e_pos")
    same_place = F.col("a_pos") == F.col("e_pos")
    joined = act.alias("a").join(exp.alias("e"), same_place & (F.col(key) == F.col("e_key")) if key else same_place, "left")
    matched = F.col("e_pos").isNotNull() & ~F.col("e.bad")
    for i, f in enumerate(schema.fields):
        c = f"col_{i + 1}"
        matched = matched & _comparable(F.col(f"a.{c}"), f.dataType).eqNullSafe(F.col(f"e.{c}"))
    matched = F.coalesce(matched, F.lit(False))
    values = [F.coalesce(_comparable(F.col(f"a.col_{i + 1}"), f.dataType).cast("string"), F.lit("null"))
              for i, f in enumerate(schema.fields)]
    both = F.struct(F.col("a_pos").alias("pos"), F.concat_ws(",", *values).alias("actual_row"), F.col("e_line").alias("expected_row"))
    k = [key] if key else []
    agg = joined.groupBy(*k).agg(F.count(F.lit(1)).alias("sv"), F.count_if(~matched).alias("m"), F.min(F.when(~matched, both)).alias("first"))
    if key:
        totals = expected.groupBy(F.col(key).alias("e_key")).agg(F.count(F.lit(1)).alias("tv"))
        agg = agg.join(totals, F.col(key) == F.col("e_key"), "left")
    elif count_all:
        agg = agg.drop("sv").crossJoin(evaluated_count(actual).withColumnRenamed("n", "sv"))
    tv = F.coalesce("tv", F.lit(0)) if key else F.lit(n_expected)
    same = (F.col("sv") == tv) & (F.col("m") == 0)
    reason = F.when(F.col("sv") != tv, F.format_string("%d rows returned, %d expected", F.col("sv"), tv)) \
        .when(~same, F.format_string("row %d is %s, expected is %s", F.col("first.pos"), F.col("first.actual_row"),
                                     F.col("first.expected_row")))
    differing = [F.when(F.col("sv") == tv, F.col(f"first.{c}")).alias(c) for c in DIFFERENCE_COLUMNS]
    return agg.select(*k, *verdict_columns(
        F.when(same, F.lit(PASS)).otherwise(F.lit(FAIL)),
        F.when(same, F.lit(None)).otherwise(F.lit("ROW_MISMATCH")),
        F.col("sv"), tv, F.lit(None), F.lit(None), reason), *differing)


__all__ = ["check_counts", "check_rows", "diff_rows", "check_schema", "check_constants",
           "typed_expected_rows", "VERDICT_SCHEMA"]

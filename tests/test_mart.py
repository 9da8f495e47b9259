"""The account flow mart on rows each test builds, against a brute-force Python computation."""

from __future__ import annotations

import random

from martcheck.plans.mart import MART_PROTOTYPE_SQL, account_flows, leg_totals
from martcheck.operators import check_rows

ACCOUNTS = "id bigint, account_num bigint, client_type string"
OPERATIONS = "operation_id bigint, account_num bigint, account_num_recipient bigint, operation_sum bigint"


def _key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def expected(accounts, operations):
    """The mart by definition, in Python: per distinct account row, the amounts of the transfers
    it received and sent; an account row present n times counts each transfer n times."""
    copies = {}
    for acc in accounts:
        copies[acc] = copies.get(acc, 0) + 1
    out = []
    for (ident, num, ctype), n in copies.items():
        inc = sum(a for _, _, r, a in operations if num is not None and r == num and a is not None)
        outc = sum(a for _, s, _, a in operations if num is not None and s == num and a is not None)
        mult = n if num is not None else 1
        out.append((ident, num, inc * mult, outc * mult, ctype))
    return sorted(out, key=_key)


def rows(df):
    got = df.select("id", "account_num", "income", "outcome", "client_type").collect()
    return sorted((tuple(r) for r in got), key=_key)


def test_edge_rows(spark):
    accounts = [
        (1, 10, "Ф"),
        (2, 20, "Ю"),
        (3, 30, "Ф"),     # idle: no transfer names it
        (4, 40, "Ю"),
        (4, 40, "Ю"),     # the same row twice doubles its totals
        (5, None, "Ф"),   # no account number: zero totals
        (None, 50, None),
    ]
    operations = [
        (1, 10, 20, 100),
        (2, 20, 10, 7),
        (3, 10, 10, 5),        # self-transfer: counts as income and as outcome
        (4, 99, 20, 11),       # unknown sender: the recipient still counts it
        (5, None, 40, 3),      # NULL sender
        (6, 40, None, 2),      # NULL recipient
        (7, 10, 20, None),     # NULL amount
        (8, 50, 50, 1),
    ]
    a = spark.createDataFrame(accounts, ACCOUNTS)
    o = spark.createDataFrame(operations, OPERATIONS)
    got = rows(account_flows(a, o))
    assert got == expected(accounts, operations)
    assert (4, 40, 6, 4, "Ю") in got
    assert (3, 30, 0, 0, "Ф") in got
    assert (5, None, 0, 0, "Ф") in got
    assert (1, 10, 12, 105, "Ф") in got
    assert (None, 50, 1, 1, None) in got


def test_random_rows_match_brute_force_and_prototype(spark):
    rng = random.Random(7)
    accounts = [(rng.randint(1, 6), rng.choice([None, *range(1, 15)]), rng.choice(["Ф", "Ю", None]))
                for _ in range(40)]
    operations = [(i, rng.choice([None, *range(1, 20)]), rng.choice([None, *range(1, 20)]),
                   rng.choice([None, *range(1, 1000)])) for i in range(300)]
    a = spark.createDataFrame(accounts, ACCOUNTS)
    o = spark.createDataFrame(operations, OPERATIONS)
    built = account_flows(a, o)
    assert rows(built) == expected(accounts, operations)

    a.createOrReplaceTempView("bank_accounts")
    o.createOrReplaceTempView("bank_operations")
    verdict = check_rows(spark.sql(MART_PROTOTYPE_SQL), built, "set").collect()[0]
    assert verdict["status"] == "PASS"


def test_hot_sender_is_one_row_per_task_before_the_shuffle(spark):
    """A sender with most transfers is combined map-side: the plan has a partial aggregate
    below the exchange."""
    o = spark.range(10000).selectExpr(
        "id AS operation_id", "CASE WHEN id % 3 = 0 THEN id ELSE 1 END AS account_num",
        "id + 1 AS account_num_recipient", "CAST(id AS BIGINT) AS operation_sum")
    plan = leg_totals(o)._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan
    totals = {r["account_num"]: (r["income"], r["outcome"]) for r in leg_totals(o).collect()}
    assert totals[1][1] == sum(i for i in range(10000) if i % 3 != 0)

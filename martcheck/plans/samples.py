"""Seeded stand-in tables with the bank's schemas, one row per key of the real tables.

The generators read only the keys of the real tables, so a stand-in has exactly the real key
set (repeated and NULL keys add nothing) and grows with it. Every drawn value is a function of
(seed, field, key) (:mod:`martcheck.functions.seeded`), so the same seed and keys give the same
rows whatever the cluster layout or partitioning; different seeds give different draws.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martcheck.functions import random_choice, random_date, random_int, seeded_hash
from martcheck.plans.mart import MART_TEXT_SCHEMA, account_flows
from martcheck.sources.delimited import ACCOUNTS_SCHEMA, OPERATIONS_SCHEMA
from martcheck.sources.sinks import read_delimited, write_delimited
from martcheck.tables import new_work_dir, read_table, resolved_path

DEFAULT_SEED = 42

# Name lists the person generator draws from: 8 surnames, 90 first-name entries (50 distinct
# names; the first 40 appear twice, so they are drawn twice as often) and 6 patronymics.
SURNAMES = ["Иванов", "Смирнов", "Кузнецов", "Попов", "Васильев", "Петров", "Соколов", "Михайлов"]
FIRST_NAMES_DISTINCT = [
    "Александр", "Алексей", "Анатолий", "Андрей", "Антон", "Аркадий", "Артём", "Борис", "Вадим", "Валентин",
    "Валерий", "Василий", "Виктор", "Виталий", "Владимир", "Владислав", "Вячеслав", "Геннадий", "Георгий", "Глеб",
    "Григорий", "Даниил", "Денис", "Дмитрий", "Евгений", "Егор", "Иван", "Игорь", "Илья", "Кирилл",
    "Константин", "Лев", "Леонид", "Максим", "Марк", "Матвей", "Михаил", "Никита", "Николай", "Олег",
    "Павел", "Пётр", "Роман", "Руслан", "Семён", "Сергей", "Станислав", "Степан", "Тимофей", "Фёдор",
]
FIRST_NAMES = FIRST_NAMES_DISTINCT + FIRST_NAMES_DISTINCT[:40]
PATRONYMICS = ["Александрович", "Сергеевич", "Иванович", "Петрович", "Николаевич", "Андреевич"]

COMPANY_PREFIX = "Company"
PERSONAL, LEGAL = "Ф", "Ю"  # U+0424 for odd account numbers, U+042E for even ones


def _keys(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.col(column).cast("bigint").alias(column)).where(F.col(column).isNotNull()).distinct()


def users(keys: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One person per ``user_id``: names drawn from the lists, born 1950-1999."""
    k = F.col("user_id")
    return keys.select(
        "user_id",
        random_choice(seed, "last_nm", k, SURNAMES).alias("last_nm"),
        random_choice(seed, "first_nm", k, FIRST_NAMES).alias("first_nm"),
        random_choice(seed, "middle_nm", k, PATRONYMICS).alias("middle_nm"),
        random_date(seed, "birth_dt", k, 1950, 2000).alias("birth_dt"))


def companies(keys: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One company per ``company_id``, named by the prefix and its id, founded 2015-2021."""
    k = F.col("company_id")
    return keys.select(
        "company_id",
        F.concat(F.lit(COMPANY_PREFIX), k.cast("string")).alias("company_name"),
        random_date(seed, "birth_dt", k, 2015, 2022).alias("birth_dt"))


def accounts(keys: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One account per ``account_num``: owner ``(n + 1) div 2``, odd numbers personal, even
    numbers legal entities, balance 1,000-99,999, opened 2015-2021."""
    k = F.col("account_num")
    return keys.select(
        "account_num",
        random_int(seed, "account_balance", k, 1000, 100000).alias("account_balance"),
        random_date(seed, "open_dt", k, 2015, 2022).alias("open_dt"),
        F.expr("(account_num + 1 - pmod(account_num + 1, 2)) div 2").cast("bigint").alias("id"),
        F.when(k % 2 != 0, F.lit(PERSONAL)).otherwise(F.lit(LEGAL)).alias("client_type"))


def ranked_accounts(keys: DataFrame) -> tuple[DataFrame, int]:
    """The account numbers with their 0-based rank in ascending order, and how many there are.

    The ranks come from a distributed sort plus per-partition counts (one small row per
    partition), never from a single-task window. :func:`with_positions` checkpoints the sorted
    keys to the shared folder, so both joins that read the ranks, and any recomputation after a
    lost executor, see the same ranks.
    """
    from martcheck.operators import with_positions

    ranked = with_positions(keys, [F.col("account_num").asc()], name="rank").select(
        (F.col("rank") - 1).alias("rank"), "account_num")
    total = ranked.agg(F.count(F.lit(1))).collect()[0][0]
    return ranked, total


def operations(operation_keys: DataFrame, account_keys: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One transfer per ``operation_id`` between accounts drawn uniformly from ``account_keys``.

    Sender and recipient are drawn independently (so a sender may be its own recipient): each
    draw is a rank ``h mod |A|`` joined to the ranked accounts, a uniformly spread equi-join.
    Amounts are 1,000-99,999 and days fall in 2015-2021.
    """
    ranked, total = ranked_accounts(account_keys)
    spark = operation_keys.sparkSession
    cols = "operation_id bigint, account_num bigint, account_num_recipient bigint, operation_sum bigint, " \
           "operation_date string"
    if total == 0:
        return spark.createDataFrame([], cols)
    k = F.col("operation_id")
    draws = operation_keys.select(
        "operation_id",
        (seeded_hash(seed, "account_num", k) % F.lit(total)).alias("s_rank"),
        (seeded_hash(seed, "account_num_recipient", k) % F.lit(total)).alias("r_rank"),
        random_int(seed, "operation_sum", k, 1000, 100000).alias("operation_sum"),
        random_date(seed, "operation_date", k, 2015, 2022).alias("operation_date"))
    senders = ranked.select(F.col("rank").alias("s_rank"), F.col("account_num"))
    recipients = ranked.select(F.col("rank").alias("r_rank"), F.col("account_num").alias("account_num_recipient"))
    return draws.join(senders, "s_rank").join(recipients, "r_rank").select(
        "operation_id", "account_num", "account_num_recipient", "operation_sum", "operation_date")


# --- jobs over the real tables' keys ------------------------------------------------------------

def sample_users(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A stand-in person per ``user_id`` of ``bank_users``."""
    return users(_keys(read_table(spark, tables_dir, "bank_users"), "user_id"), seed)


def sample_companies(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A stand-in company per ``company_id`` of ``bank_companies``."""
    return companies(_keys(read_table(spark, tables_dir, "bank_companies"), "company_id"), seed)


def sample_accounts(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A stand-in account per distinct account number of ``bank_accounts``."""
    return accounts(_keys(read_table(spark, tables_dir, "bank_accounts"), "account_num"), seed)


def sample_operations(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A stand-in transfer per distinct ``operation_id`` of ``bank_operations``."""
    return operations(_keys(read_table(spark, tables_dir, "bank_operations"), "operation_id"),
                      _keys(read_table(spark, tables_dir, "bank_accounts"), "account_num"), seed)


SAMPLE_TABLES = {
    "users": (sample_users, "user_id", "user_id bigint, last_nm string, first_nm string, middle_nm string, birth_dt string"),
    "companies": (sample_companies, "company_id", "company_id bigint, company_name string, birth_dt string"),
    "accounts": (sample_accounts, "account_num",
                 "account_num bigint, account_balance bigint, open_dt string, id bigint, client_type string"),
    "operations": (sample_operations, "operation_id",
                   "operation_id bigint, account_num bigint, account_num_recipient bigint, operation_sum bigint, "
                   "operation_date string"),
}


def generate_samples(spark: SparkSession, tables_dir: str, out_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Write the four stand-in tables under ``out_dir`` as ``;``-separated text with a header
    (refusing folders that exist) and report each table's row count and key range, read back
    from the written files."""
    report = None
    for name, (job, key, schema) in SAMPLE_TABLES.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_delimited(job(spark, tables_dir, seed), path)
        back = read_delimited(spark, path, schema).agg(
            F.count(F.lit(1)).alias("row_count"), F.min(key).alias("key_min"), F.max(key).alias("key_max"))
        part = back.select(F.lit(name).alias("table_name"), "row_count",
                           F.col("key_min").cast("bigint").alias("key_min"),
                           F.col("key_max").cast("bigint").alias("key_max"))
        report = part if report is None else report.unionByName(part)
    return report


def bank_samples_generate(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate all four stand-in tables into a new folder under the shared folder."""
    return generate_samples(spark, tables_dir, new_work_dir(spark, "samples"), seed)


def generate_bank(spark: SparkSession, size: int, out_dir: str, seed: int = DEFAULT_SEED) -> None:
    """Write a bank of ``size`` people as the text folders ``people``, ``companies``, ``accounts`` and ``transfers``.

    There are as many companies, twice as many accounts and ten times as many transfers, numbered from 1. A folder
    that exists is refused before anything is written.
    """
    def keys(name: str, times: int) -> DataFrame:
        return spark.range(1, times * size + 1).select(F.col("id").alias(name))

    def drawn_account(field: str) -> Column:
        return F.lit(1) + seeded_hash(seed, field, "operation_id") % F.lit(2 * size)

    transfers = keys("operation_id", 10).select(
        "operation_id", drawn_account("account_num").alias("account_num"),
        drawn_account("account_num_recipient").alias("account_num_recipient"),
        random_int(seed, "operation_sum", "operation_id", 1000, 100000).alias("operation_sum"),
        random_date(seed, "operation_date", "operation_id", 2015, 2022).alias("operation_date"))
    folders = {"people": users(keys("user_id", 1), seed), "companies": companies(keys("company_id", 1), seed),
               "accounts": accounts(keys("account_num", 2), seed), "transfers": transfers}
    there = [name for name in folders if resolved_path(spark, f"{out_dir}/{name}")[1]]
    if there:
        raise FileExistsError(f"{out_dir} already holds {', '.join(there)}")
    for name, rows in folders.items():
        write_delimited(rows, f"{out_dir}/{name}")


def mart_from_folders(spark: SparkSession, bank_dir: str, out_path: str) -> DataFrame:
    """Build the account flow mart from a bank's text folders, write it as text at ``out_path`` and read it back.

    Earlier output there is replaced."""
    held = read_delimited(spark, f"{bank_dir}/accounts", ACCOUNTS_SCHEMA)
    moved = read_delimited(spark, f"{bank_dir}/transfers", OPERATIONS_SCHEMA)
    write_delimited(account_flows(held, moved), out_path, mode="overwrite")
    return read_delimited(spark, out_path, MART_TEXT_SCHEMA)


def generated_bank_mart(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The mart of a generated bank with as many people as ``bank_users`` has rows."""
    size = read_table(spark, tables_dir, "bank_users").count()
    generate_bank(spark, size, bank := new_work_dir(spark, "bank"), seed)
    return mart_from_folders(spark, bank, f"{bank}/mart")


SAMPLE_KEY_RANGES_SQL = """
SELECT 'users' AS table_name, COUNT(DISTINCT user_id) AS row_count, MIN(user_id) AS key_min, MAX(user_id) AS key_max
FROM bank_users
UNION ALL SELECT 'companies', COUNT(DISTINCT company_id), MIN(company_id), MAX(company_id) FROM bank_companies
UNION ALL SELECT 'accounts', COUNT(DISTINCT account_num), MIN(account_num), MAX(account_num) FROM bank_accounts
UNION ALL SELECT 'operations', COUNT(DISTINCT operation_id), MIN(operation_id), MAX(operation_id) FROM bank_operations
"""


# --- single seeded columns --------------------------------------------------------------------------

def random_int_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded amount per distinct ``operation_id``: seed 42, field operation_sum, [1000, 100000)."""
    keys = _keys(read_table(spark, tables_dir, "bank_operations"), "operation_id")
    return keys.select(F.col("operation_id").alias("row_id"),
                       random_int(42, "operation_sum", F.col("operation_id"), 1000, 100000).alias("value"))


def _duck_hash(field: str, key: str) -> str:
    return f"CAST(('0x' || substr(md5('42:{field}:' || CAST({key} AS VARCHAR)), 1, 15)) AS BIGINT)"


# DuckDB: the mart of the generated bank.
GENERATED_MART_SQL = f"""
WITH size AS (SELECT COUNT(*) AS n FROM bank_users),
moved AS (
    SELECT 1 + {_duck_hash('account_num', 'k')} % (2 * n) AS sender, 1 + {_duck_hash('account_num_recipient', 'k')} % (2 * n) AS recipient,
           1000 + {_duck_hash('operation_sum', 'k')} % 99000 AS amount
    FROM size, range(1, 10 * (SELECT n FROM size) + 1) t(k)
)
SELECT CAST((k + 1) // 2 AS INTEGER) AS id, CAST(k AS INTEGER) AS account_num,
       CAST(COALESCE((SELECT SUM(amount) FROM moved WHERE recipient = k), 0) AS BIGINT) AS income,
       CAST(COALESCE((SELECT SUM(amount) FROM moved WHERE sender = k), 0) AS BIGINT) AS outcome,
       CASE WHEN k % 2 = 1 THEN '{PERSONAL}' ELSE '{LEGAL}' END AS client_type
FROM range(1, 2 * (SELECT n FROM size) + 1) t(k)
"""

SEEDED_AMOUNTS_SQL = f"""
SELECT operation_id AS row_id, CAST(1000 + {_duck_hash('operation_sum', 'operation_id')} % 99000 AS BIGINT) AS value
FROM (SELECT DISTINCT operation_id FROM bank_operations WHERE operation_id IS NOT NULL)
"""


def random_date_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded day per distinct ``operation_id``: seed 42, field operation_date, 2015-2021."""
    keys = _keys(read_table(spark, tables_dir, "bank_operations"), "operation_id")
    return keys.select(F.col("operation_id").alias("row_id"),
                       random_date(42, "operation_date", F.col("operation_id"), 2015, 2022).alias("value"))


SEEDED_DAYS_SQL = f"""
SELECT operation_id AS row_id,
       strftime(DATE '2015-01-01' + CAST({_duck_hash('operation_date', 'operation_id')}
                % (DATE '2022-01-01' - DATE '2015-01-01') AS INTEGER), '%d.%m.%Y') AS value
FROM (SELECT DISTINCT operation_id FROM bank_operations WHERE operation_id IS NOT NULL)
"""

CLIENT_TYPE_WEIGHTS = ["Ф", "Ю", "Ю"]  # 'Ю' listed twice: drawn with weight 2


def random_choice_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded pick per distinct account number from ``['Ф', 'Ю', 'Ю']``: seed 42, field client_type."""
    keys = _keys(read_table(spark, tables_dir, "bank_accounts"), "account_num")
    return keys.select(F.col("account_num").alias("row_id"),
                       random_choice(42, "client_type", F.col("account_num"), CLIENT_TYPE_WEIGHTS).alias("value"))


SEEDED_CLIENT_TYPES_SQL = f"""
SELECT account_num AS row_id, ['Ф', 'Ю', 'Ю'][1 + {_duck_hash('client_type', 'account_num')} % 3] AS value
FROM (SELECT DISTINCT account_num FROM bank_accounts WHERE account_num IS NOT NULL)
"""


def _duck_list(values: list[str]) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


def _duck_day(field: str, key: str, min_year: int, max_year: int) -> str:
    return (f"strftime(DATE '{min_year}-01-01' + CAST({_duck_hash(field, key)} % "
            f"(DATE '{max_year}-01-01' - DATE '{min_year}-01-01') AS INTEGER), '%d.%m.%Y')")


# DuckDB: the stand-in people, seed 42, one per distinct user_id.
SAMPLE_USERS_SQL = f"""
SELECT user_id,
       {_duck_list(SURNAMES)}[1 + {_duck_hash('last_nm', 'user_id')} % {len(SURNAMES)}] AS last_nm,
       {_duck_list(FIRST_NAMES)}[1 + {_duck_hash('first_nm', 'user_id')} % {len(FIRST_NAMES)}] AS first_nm,
       {_duck_list(PATRONYMICS)}[1 + {_duck_hash('middle_nm', 'user_id')} % {len(PATRONYMICS)}] AS middle_nm,
       {_duck_day('birth_dt', 'user_id', 1950, 2000)} AS birth_dt
FROM (SELECT DISTINCT CAST(user_id AS BIGINT) AS user_id FROM bank_users WHERE user_id IS NOT NULL)
"""

# DuckDB: the stand-in companies, seed 42, one per distinct company_id.
SAMPLE_COMPANIES_SQL = f"""
SELECT company_id, '{COMPANY_PREFIX}' || CAST(company_id AS VARCHAR) AS company_name,
       {_duck_day('birth_dt', 'company_id', 2015, 2022)} AS birth_dt
FROM (SELECT DISTINCT CAST(company_id AS BIGINT) AS company_id FROM bank_companies WHERE company_id IS NOT NULL)
"""

# DuckDB: the stand-in accounts, seed 42, one per distinct account number.
SAMPLE_ACCOUNTS_SQL = f"""
SELECT account_num,
       CAST(1000 + {_duck_hash('account_balance', 'account_num')} % 99000 AS BIGINT) AS account_balance,
       {_duck_day('open_dt', 'account_num', 2015, 2022)} AS open_dt,
       CAST(floor((account_num + 1) / 2) AS BIGINT) AS id,
       CASE WHEN account_num % 2 <> 0 THEN '{PERSONAL}' ELSE '{LEGAL}' END AS client_type
FROM (SELECT DISTINCT CAST(account_num AS BIGINT) AS account_num FROM bank_accounts WHERE account_num IS NOT NULL)
"""

# DuckDB: the stand-in transfers, seed 42: sender and recipient are the accounts whose 0-based
# rank in ascending account-number order equals the drawn rank.
SAMPLE_OPERATIONS_SQL = f"""
WITH ranked AS (
    SELECT account_num, ROW_NUMBER() OVER (ORDER BY account_num) - 1 AS rank
    FROM (SELECT DISTINCT CAST(account_num AS BIGINT) AS account_num FROM bank_accounts WHERE account_num IS NOT NULL)
), total AS (SELECT COUNT(*) AS n FROM ranked),
draws AS (
    SELECT operation_id,
           {_duck_hash('account_num', 'operation_id')} % (SELECT n FROM total) AS s_rank,
           {_duck_hash('account_num_recipient', 'operation_id')} % (SELECT n FROM total) AS r_rank,
           CAST(1000 + {_duck_hash('operation_sum', 'operation_id')} % 99000 AS BIGINT) AS operation_sum,
           {_duck_day('operation_date', 'operation_id', 2015, 2022)} AS operation_date
    FROM (SELECT DISTINCT CAST(operation_id AS BIGINT) AS operation_id FROM bank_operations
          WHERE operation_id IS NOT NULL)
)
SELECT d.operation_id, s.account_num, r.account_num AS account_num_recipient, d.operation_sum, d.operation_date
FROM draws d JOIN ranked s ON s.rank = d.s_rank JOIN ranked r ON r.rank = d.r_rank
"""

"""Which checks notice a damaged mart."""

from __future__ import annotations

from martcheck.plans.damage import FAULTS, damage_trial
from martcheck.sources.published import publish_table, published_table
from martcheck.tables import MART_TABLE


def test_each_fault_is_noticed_by_the_checks_it_breaks(spark, tables_dir):
    texts = {
        "checks/a/test_1_source_counts.sql": "SELECT COUNT(*) FROM dm_sum_operations",
        "checks/a/test_1_target_counts.sql": "SELECT COUNT(*) FROM (SELECT DISTINCT id, account_num, client_type FROM bank_accounts)",
        "checks/a/test_2_source_counts.sql": "SELECT COUNT(*) FROM DM_SUM_OPERATIONS WHERE income IS NULL",
        "checks/a/test_2_target_counts.sql": "SELECT 0",
        "checks/a/test_3_source_arrays.sql": "SELECT SUM(income) FROM dm_sum_operations",
        "checks/a/test_3_target_arrays.sql": "SELECT -1",      # never passes
        "checks/a/test_4_source_counts.sql": "SELECT 1",       # doesn't read the mart
        "checks/a/test_4_target_counts.sql": "SELECT 1",
        "checks/b/test_1_source_ddl.sql": "id;bigint\naccount_num;bigint\nincome;bigint\noutcome;bigint\nclient_type;string",
        "checks/b/test_1_target_ddl.sql": "DESCRIBE dm_sum_operations",
        "checks/c/read_me.txt": "a suite without checks",
    }
    published = publish_table(spark.createDataFrame([(1, 10, 5, 6, "Ф")], "id bigint, account_num bigint, income bigint, outcome bigint, client_type string"), MART_TABLE)
    found = {(r["suite"], r["fault"]): r["noticed_by"]
             for r in damage_trial(spark, tables_dir, spark.createDataFrame(list(texts.items()), "path string, content string")).collect()}
    noticed = {("checks/a", "idle_lost"): ["test_1_counts"], ("checks/a", "null_totals"): ["test_2_counts"],
               ("checks/a", "repeated"): ["test_1_counts"], ("checks/b", "column_lost"): ["test_1_ddl"]}
    assert found == {(f"checks/{s}", fault): noticed.get((f"checks/{s}", fault), []) for s in "abc" for fault in FAULTS}
    assert published_table(spark, MART_TABLE).collect() == published.collect()

from decimal import Decimal as D

import pytest
from builders import customer, tables
from oracle import assert_same, duck_connection

from churnwise.operators import quality as q
from churnwise.sources.tables import BankTables


def test_rule_order_and_null_handling(spark):
    t = tables(spark, bank_customers=[
        customer(1),
        customer(2, name="", age=17, gender="Male", country="X", salary="-1.00", tenure=60,
                 prd=0, credit=999),
        customer(3, name=None, age=None, gender=None, country=None, salary=None, tenure=None,
                 prd=None, credit=None),
        customer(4, name="é" * 100, gender=" female"),
    ])
    create = {r["customer_id"]: r for r in q.check_customers(t.customers).collect()}
    patch = {r["customer_id"]: r for r in q.check_customers(t.customers, partial=True).collect()}
    all_rules = ["name_length", "age_range", "gender_value", "country_length", "salary_min",
                 "tenure_range", "products_range", "credit_range"]
    assert create[1]["valid"] and create[1]["failed_rules"] == []
    assert create[2]["failed_rules"] == all_rules
    assert create[3]["failed_rules"] == all_rules
    assert patch[3]["valid"]
    assert create[4]["failed_rules"] == ["gender_value"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quality_reports_match_reference_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    t, con = BankTables.from_folder(spark, path), duck_connection(path)
    assert assert_same(q.check_customers(t.customers), con, q.customer_rules_sql(False)) > 0
    assert assert_same(q.check_customers(t.customers, partial=True), con,
                       q.customer_rules_sql(True)) > 0
    assert assert_same(q.pk_duplicates(t), con, q.pk_duplicates_sql()) == 13
    assert assert_same(q.enum_domains(t), con, q.enum_domains_sql()) == 12
    assert assert_same(q.fk_orphans(t), con, q.fk_orphans_sql()) == 12


def test_duplicate_and_orphan_counts_by_hand(spark):
    t = tables(spark,
               account_holders=[(1, 1, "primary"), (1, 1, "primary"), (1, 1, "primary"),
                                (2, 5, "primary")],
               accounts=[(1, 1, "savings", D("1.00"), "active", None)],
               bank_customers=[customer(1)])
    dups = {r["table_name"] + ":" + r["key_columns"]: (r["duplicate_keys"], r["extra_rows"])
            for r in q.pk_duplicates(t).collect()}
    assert dups["account_holders:account_id,customer_id"] == (1, 2)
    orphans = {r["child"]: r["orphan_rows"] for r in q.fk_orphans(t).collect()}
    assert orphans["account_holders.account_id"] == 1
    assert orphans["account_holders.customer_id"] == 1

from pyspark.sql import functions as F

from churnwise.plans.synthetic import synth_bank_batches


def test_batches_refer_only_to_generated_accounts(spark, data_root):
    rows = synth_bank_batches(spark, f"{data_root}/sf0.001").persist()
    n = rows.count()
    assert n == rows.select("txn_id").distinct().count()
    accounts = rows.groupBy("account_id").agg(F.first("batch").alias("to"))
    transfers = rows.where("txn_type = 'transfer'")
    found = transfers.join(accounts.withColumnRenamed("account_id", "reference_account"),
                           "reference_account")
    assert found.count() == transfers.count() > 0
    assert found.where("reference_account = account_id or to <> batch").count() == 0
    assert rows.where("txn_type <> 'transfer' and reference_account is not null").count() == 0
    assert rows.where("customer_id = secondary_customer_id or year(txn_date) <> 2024 "
                      "or amount < 500 or amount > 50001").count() == 0
    shared = rows.groupBy("account_id").agg(F.max("secondary_customer_id").alias("s"))
    share = shared.agg(F.count("s") / F.count(F.lit(1))).first()[0]
    assert abs(share - 1 / 6) < 2 / shared.count() ** 0.5 * 1.5
    rows.unpersist()

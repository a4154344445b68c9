import os

from churnwise.__main__ import JOBS, OPERATIONS, main


def test_cli_lists_and_runs_a_job(spark, sf01, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "nightly_full_scoring" in listed and len(listed) == len(JOBS) + len(OPERATIONS)
    out = os.path.join(spark.sparkContext.getCheckpointDir(), "cli-country-risk")
    assert main(["country_risk", sf01, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_scale_settings_size_partitions_from_input():
    from churnwise.session import scale_settings
    tb = 1 << 40
    big = scale_settings(100 * tb)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * tb // (256 << 20)
    assert int(big["spark.sql.files.maxPartitionBytes"]) == 512 << 20
    small = scale_settings(10 << 30)
    assert int(small["spark.sql.shuffle.partitions"]) == 40
    assert int(scale_settings(1)["spark.sql.shuffle.partitions"]) == 1


def test_jdbc_tables_are_read_only_when_used(spark):
    import pytest
    from churnwise.sources.tables import BankTables
    # A made-up URL: nothing listens there, and nothing is contacted until a table is used.
    tables = BankTables.from_jdbc(spark, "jdbc:postgresql://127.0.0.1:1/none",
                                  {"user": "reader", "driver": "org.postgresql.Driver"})
    from churnwise.operators import features
    with pytest.raises(Exception):
        features.model_features(tables).count()


def test_cli_store_runs_build_on_each_other(spark, sf01):
    from churnwise.sources.store import SnapshotStore
    root = os.path.join(spark.sparkContext.getCheckpointDir(), "cli-store")
    assert main(["nightly_full_scoring", sf01, "--store", root, "--show", "1"]) == 0
    assert main(["hourly_incremental_scoring", sf01, "--store", root, "--show", "1"]) == 0
    versions = SnapshotStore(spark, root).versions()
    assert versions[0] == 0 and len(versions) >= 3


def test_auto_size_measures_the_input(spark, sf01):
    from churnwise.session import input_bytes, scale_settings
    size = input_bytes(spark, sf01)
    assert size > 1 << 20
    saved = {k: spark.conf.get(k, None) for k in scale_settings(size)}
    try:
        assert main(["dashboard_stats", sf01, "--auto-size", "--show", "1"]) == 0
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(512 << 20)
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_cli_operations_change_the_store(spark, sf01):
    import pytest

    from churnwise.sources.store import SnapshotStore
    shared = spark.sparkContext.getCheckpointDir()
    root, rows = os.path.join(shared, "cli-operations"), os.path.join(shared, "cli-ids")
    before = spark.read.parquet(f"{sf01}/bank_customers.parquet")
    chosen = [r[0] for r in before.select("customer_id").orderBy("customer_id").take(3)]
    spark.createDataFrame([(i,) for i in chosen], "customer_id long").write.parquet(rows)
    given = ["--store", root, "--rows", rows, "--show", "1"]
    with pytest.raises(SystemExit):
        main(["delete_customers", sf01, "--rows", rows])
    assert main(["score_customers", sf01, *given]) == 0
    assert main(["action_alerts", sf01, *given]) == 0
    store = SnapshotStore(spark, root)
    alerts = store.tables().alerts.collect()
    assert {r["alert_sent"] for r in alerts if r["customer_id"] in chosen} <= {1}
    assert main(["delete_customers", sf01, *given]) == 0
    left = store.tables().customers
    assert left.where(left.customer_id.isin(chosen)).count() == 0
    assert left.count() == before.count() - 3

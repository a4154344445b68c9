import datetime as dt
from decimal import Decimal as D

import pytest
from builders import customer, tables
from oracle import assert_same, duck_connection

from churnwise.operators import reporting as rp
from churnwise.sources.tables import BankTables

T0 = dt.datetime(2024, 1, 10)


def test_bands_with_unscored_and_null_scores(spark):
    t = tables(spark,
               bank_customers=[customer(i, country="UK" if i % 2 else "USA") for i in range(1, 7)],
               churn_predictions=[(1, D("80.00"), T0), (2, D("50.00"), T0), (3, D("10.00"), T0),
                                  (4, None, T0), (99, D("90.00"), T0)])
    stats = rp.dashboard_stats(t).first()
    assert tuple(stats)[:4] == (6, 1, 1, 1)
    assert stats["avg_risk_score"] == D("46.67")
    dist = {r["risk_band"]: r["count"] for r in rp.risk_distribution(t).collect()}
    assert dist == {"High": 2, "Medium": 1, "Low": 2}
    low = [r["customer_id"] for r in rp.customer_list(t, "Low").collect()]
    assert low == [3, 4, 5, 6]
    high = rp.customer_list(t, "High").collect()
    assert [r["customer_id"] for r in high] == [1] and high[0]["risk_band"] == "High"
    page = [r["customer_id"] for r in rp.customer_list(t, None, limit=2, offset=1).collect()]
    assert page == [2, 3]
    countries = {r["country"]: (r["avg_risk"], r["customer_count"])
                 for r in rp.country_risk(t).collect()}
    assert countries == {"UK": (D("45.00"), 2), "USA": (D("50.00"), 2)}


def test_page_bounds_are_checked(spark):
    t = tables(spark)
    with pytest.raises(ValueError):
        rp.customer_list(t, limit=0)
    with pytest.raises(ValueError):
        rp.customer_list(t, limit=5001)
    with pytest.raises(ValueError):
        rp.customer_list(t, offset=-1)
    with pytest.raises(ValueError):
        rp.alert_queue(t, limit=101)
    with pytest.raises(ValueError):
        rp.customer_list(t, band="Severe")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_reference_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    t, con = BankTables.from_folder(spark, path), duck_connection(path)
    assert assert_same(rp.dashboard_stats(t), con, rp.DASHBOARD_STATS_SQL) == 1
    assert assert_same(rp.risk_distribution(t), con, rp.RISK_DISTRIBUTION_SQL) > 0
    assert assert_same(rp.country_risk(t), con, rp.COUNTRY_RISK_SQL, ordered=True) > 0
    assert assert_same(rp.country_band_matrix(t), con, rp.COUNTRY_BAND_MATRIX_SQL) > 0
    for band in (None, "High", "Medium", "Low"):
        assert assert_same(rp.customer_list(t, band), con, rp.customer_list_sql(band),
                           ordered=True) > 0
    assert assert_same(rp.customer_list(t, None, 50, 200), con,
                       rp.customer_list_sql(None, 50, 200), ordered=True) == 50
    assert assert_same(rp.customer_360(t), con, rp.customer_360_sql()) == 1000
    assert assert_same(rp.customer_card(t), con, rp.customer_card_sql()) == 1000
    assert assert_same(rp.alert_queue(t), con, rp.ALERT_QUEUE_SQL, ordered=True) == 20
    assert assert_same(rp.alert_queue_enriched(t), con, rp.alert_queue_enriched_sql(),
                       ordered=True) > 0
    assert assert_same(rp.recent_login_ids(t), con, rp.RECENT_LOGIN_IDS_SQL) > 0


def test_customer_detail_is_a_point_lookup(spark, sf01, duck01):
    t = BankTables.from_folder(spark, sf01)
    cid = t.customers.orderBy("customer_id").first()["customer_id"]
    assert assert_same(rp.customer_detail(t, cid), duck01,
                       rp.customer_360_sql(f"f.customer_id = {cid}")) == 1
    assert rp.customer_detail(t, -5).count() == 0


def test_dashboard_json_keeps_nulls_and_formats_times(spark, sf01):
    import json
    rows = rp.dashboard_json_rows(BankTables.from_folder(spark, sf01)).collect()
    assert len(rows) == 500
    records = [json.loads(r["record"]) for r in rows]
    assert all(len(r) == len(rp.LIST_COLUMNS) for r in records)
    stamped = [r["score_updated_at"] for r in records if r["score_updated_at"]]
    assert stamped and all(len(s) == 19 and s[10] == " " for s in stamped)


def test_percentiles_are_within_rank_error(spark, sf01):
    t = BankTables.from_folder(spark, sf01)
    values = sorted(float(r[0]) for r in t.predictions.where("risk_score is not null")
                    .select("risk_score").collect())
    n = len(values)
    got = rp.risk_score_percentiles(t).orderBy("q").collect()
    previous = None
    for r in got:
        ranks = [i + 1 for i, v in enumerate(values) if v == r["risk_score"]]
        assert any(abs(k - r["q"] * n) <= 0.01 * n + 1 for k in ranks)
        assert previous is None or r["risk_score"] >= previous
        previous = r["risk_score"]


def test_percentiles_of_no_scores_are_null(spark):
    rows = rp.risk_score_percentiles(tables(spark)).collect()
    assert len(rows) == 5 and all(r["risk_score"] is None for r in rows)


def test_daily_active_sketch_is_exact_for_small_days_and_close_for_large(spark):
    from churnwise.sources.schemas import SCHEMAS
    base = dt.datetime(2023, 1, 1, 9)
    rows, login_id = [], 0
    for k in range(1, 151):                                   # day k: k customers, twice each
        for c in range(k):
            for _ in range(2):
                rows.append((login_id, k * 1000 + c, base + dt.timedelta(days=k)))
                login_id += 1
    big_day = dt.datetime(2024, 1, 2, 9)
    rows += [(10**7 + i, i, big_day) for i in range(40000)]   # 40,000 customers
    rows += [(10**8, 5, None)]
    logins = spark.createDataFrame(rows, SCHEMAS["login_activity"]).repartition(8)
    t = BankTables.from_frames(spark, {"login_activity": logins})
    got = {r["login_day"]: r["active_customers"]
           for r in rp.approx_daily_active_customers(t).collect()}
    for k in range(1, 151):
        assert got[(base + dt.timedelta(days=k)).date()] == k
    assert abs(got[big_day.date()] - 40000) <= 0.05 * 40000
    assert len(got) == 151


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exposure_reports_match_reference_sql(spark, data_root, folder):
    from churnwise.operators import exposure as ex
    path = f"{data_root}/{folder}"
    t, con = BankTables.from_folder(spark, path), duck_connection(path)
    assert assert_same(ex.branch_risk(t), con, ex.BRANCH_RISK_SQL) > 0
    assert assert_same(ex.dormant_high_value(t), con, ex.DORMANT_HIGH_VALUE_SQL) > 0


def test_dormant_high_value_by_hand(spark):
    from churnwise.operators import exposure as ex
    t = tables(
        spark,
        bank_customers=[customer(1), customer(2), customer(3)],
        accounts=[(10, 1, "savings", D("150000.00"), "active", None),
                  (20, 1, "savings", D("150000.00"), "active", None),
                  (30, 2, "savings", D("150000.00"), "active", None)],
        account_holders=[(10, 1, "primary"), (20, 2, "primary"), (30, 3, "primary")],
        login_activity=[(1, 2, dt.datetime(2024, 1, 20))],
        account_txns=[(1, 30, "debit", D("1.00"), dt.datetime(2023, 11, 1), "success", None)],
    )
    rows = {r["customer_id"]: r for r in ex.dormant_high_value(t).collect()}
    assert sorted(rows) == [1, 3]
    assert rows[3]["last_txn_at"] == dt.datetime(2023, 11, 1)
    branches = {r["branch_id"]: r for r in ex.branch_risk(t).collect()}
    assert branches[1]["accounts"] == 2 and branches[1]["customers"] == 2


def test_pages_match_reference_sql(spark, sf01, duck01):
    t = BankTables.from_folder(spark, sf01)
    for band, limit, offset in ((None, 37, 100), ("Low", 500, 400), (None, 5, 995)):
        page = rp.customer_list(t, band, limit, offset)
        assert_same(page, duck01, rp.customer_list_sql(band, limit, offset), ordered=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alert_aging_matches_reference_sql(spark, data_root, folder):
    from churnwise.operators import exposure as ex
    path = f"{data_root}/{folder}"
    rows = assert_same(ex.alert_aging(BankTables.from_folder(spark, path)),
                       duck_connection(path), ex.ALERT_AGING_SQL)
    assert rows > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_txn_velocity_drop_matches_reference_sql(spark, data_root, folder):
    from churnwise.operators import exposure as ex
    path = f"{data_root}/{folder}"
    rows = assert_same(ex.txn_velocity_drop(BankTables.from_folder(spark, path)),
                       duck_connection(path), ex.TXN_VELOCITY_DROP_SQL)
    assert rows > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retention_call_list_matches_reference_sql(spark, data_root, folder):
    from churnwise.operators import exposure as ex
    path = f"{data_root}/{folder}"
    rows = assert_same(ex.retention_call_list(BankTables.from_folder(spark, path)),
                       duck_connection(path), ex.RETENTION_CALL_LIST_SQL, ordered=True)
    assert rows > 0
    with pytest.raises(ValueError):
        ex.retention_call_list(BankTables.from_folder(spark, path), limit=0)


def test_dashboard_json_records_equal_reference_as_json(spark, sf01, duck01):
    import json
    spark_rows = {r["customer_id"]: json.loads(r["record"]) for r in
                  rp.dashboard_json_rows(BankTables.from_folder(spark, sf01)).collect()}
    duck_rows = {k: json.loads(v) for k, v in duck01.sql(rp.dashboard_json_sql()).fetchall()}
    assert spark_rows == duck_rows and len(spark_rows) == 500

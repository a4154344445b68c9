"""Command-line runner: ``python -m churnwise <job> <raw folder> [--out PATH] [--show N]``.

Runs one job over a folder of ``<table>.parquet`` extracts with a local Spark
session (or the session of ``spark-submit``) and either writes the result as
Parquet or prints its first rows.  ``python -m churnwise --list`` lists jobs.

With ``--store PATH`` the stateful jobs (load, behaviour, nightly, hourly,
customer 360, ranking, legacy rescale, retraining, daily build) run against a persistent snapshot
store whose first version is the raw folder, so scheduled runs build on each other.  The customer
lists then read the ranking that ``customer_ranking`` published.

Everyday operations need ``--store`` and ``--rows PATH``, a Parquet folder with
the customer ids (first column), creation requests, partial updates, a log of mixed
requests or SQL seed statements: score_customers, action_alerts, create_customers,
update_customers, delete_customers, apply_changes, load_seeds and take_over.
"""

from __future__ import annotations

import argparse
import sys

from churnwise.plans import (customer_ops, customer_pages, daily_build, history_reports, learning,
                             model_register, publish, quality_jobs, reads, scoring_runs,
                             snapshot_load, synthetic, takeover)
from churnwise.streaming import logins as stream_logins

JOBS = {
    "model_features": reads.model_features,
    "model_features_exact": reads.model_features_exact,
    "primary_balance": reads.primary_balance,
    "has_credit_card": reads.has_credit_card,
    "loan_summary": reads.loan_summary,
    "features_encoded": reads.features_encoded,
    "churn_scores": reads.churn_scores,
    "run_summary": reads.run_summary,
    "heuristic_eval": reads.heuristic_eval,
    "dashboard_stats": reads.dashboard_stats,
    "risk_distribution": reads.risk_distribution,
    "country_risk": reads.country_risk,
    "country_band_matrix": reads.country_band_matrix,
    "customer_list": reads.customer_list,
    "customer_list_high": reads.customer_list_high,
    "customer_list_medium": reads.customer_list_medium,
    "customer_list_low": reads.customer_list_low,
    "customer_ranking": customer_pages.customer_ranking,
    "customer_card": reads.customer_card,
    "dashboard_json_rows": reads.dashboard_json_rows,
    "alert_queue": reads.alert_queue,
    "alert_queue_all": reads.alert_queue_all,
    "alert_queue_enriched": reads.alert_queue_enriched,
    "recent_login_ids": reads.recent_login_ids,
    "score_band_transitions": reads.score_band_transitions,
    "risk_score_percentiles": reads.risk_score_percentiles,
    "approx_daily_active_customers": reads.approx_daily_active_customers,
    "alert_actions": reads.alert_actions,
    "branch_risk": reads.branch_risk,
    "dormant_high_value": reads.dormant_high_value,
    "alert_aging": reads.alert_aging,
    "txn_velocity_drop": reads.txn_velocity_drop,
    "retention_call_list": reads.retention_call_list,
    "household_risk": reads.household_risk,
    "churn_reasons": reads.churn_reasons,
    "retention_effect": reads.retention_effect,
    "score_drift": history_reports.score_drift,
    "score_version_quality": history_reports.score_version_quality,
    "customer_balance_history": history_reports.customer_balance_history,
    "customer_activity_daily": history_reports.customer_activity_daily,
    "alert_episodes": history_reports.alert_episodes,
    "churn_training_set": history_reports.churn_training_set,
    "churn_model_retrain": model_register.churn_model_retrain,
    "deposits_at_risk": model_register.deposits_at_risk_report,
    "seed_sql_load": takeover.seed_sql_load,
    "takeover_load": takeover.takeover_load,
    "retention_daily_build": daily_build.retention_daily_build,
    "customer_360": publish.customer_360,
    "predictions_upsert": publish.predictions_upsert,
    "alerts_after_scoring": publish.alerts_after_scoring,
    "scores_normalized": publish.scores_normalized,
    "nightly_full_scoring": scoring_runs.nightly_full_scoring,
    "hourly_incremental_scoring": scoring_runs.hourly_incremental_scoring,
    "dq_customer_rules": quality_jobs.dq_customer_rules,
    "dq_patch_rules": quality_jobs.dq_patch_rules,
    "dq_pk_duplicates": quality_jobs.dq_pk_duplicates,
    "dq_enum_domains": quality_jobs.dq_enum_domains,
    "dq_fk_orphans": quality_jobs.dq_fk_orphans,
    "behavior_derived": quality_jobs.behavior_derived,
    "bank_snapshot_load": snapshot_load.bank_snapshot_load,
    "stream_hourly_active_customers": stream_logins.stream_hourly_active_customers,
    "stream_login_rescore": stream_logins.stream_login_rescore,
    "churn_model_train": learning.churn_model_train,
    "churn_scores_model": learning.churn_scores_model,
    "churn_model_eval": learning.churn_model_eval,
    "model_vs_rules": learning.model_vs_rules,
    "synth_bank_tables": synthetic.synth_bank_tables,
    "synth_customers": synthetic.synth_customers,
    "synth_customer_quotas": synthetic.synth_customer_quotas,
}


def _store_jobs():
    from churnwise.plans.quality_jobs import publish_behavior
    from churnwise.plans.snapshot_load import load_snapshot
    return {
        "bank_snapshot_load": lambda store, folder: load_snapshot(store, folder),
        "behavior_derived": lambda store, folder: publish_behavior(store),
        "nightly_full_scoring": lambda store, folder: scoring_runs.nightly_run(
            store, scorer=model_register.scorer_in_use(store)).predictions,
        "churn_model_retrain": lambda store, folder: model_register.retrain(store),
        "hourly_incremental_scoring":
            lambda store, folder: scoring_runs.hourly_run(store).predictions,
        "customer_360": lambda store, folder: publish.publish_customer_360(store),
        "customer_ranking": lambda store, folder: customer_pages.publish_ranking(store),
        "customer_list": lambda store, folder: customer_pages.customer_page(store),
        "customer_list_high": lambda store, folder: customer_pages.customer_page(store, "High"),
        "customer_list_medium": lambda store, folder: customer_pages.customer_page(store, "Medium"),
        "customer_list_low": lambda store, folder: customer_pages.customer_page(store, "Low"),
        "scores_normalized": lambda store, folder: publish.publish_scores_normalized(store),
        "retention_daily_build": daily_build.daily_build,
    }


def _score_listed(store, ids):
    if ids.isEmpty():
        raise SystemExit("no customer ids given; nightly_full_scoring scores everyone")
    return scoring_runs.targeted_run(store, ids).predictions.join(
        ids.select(ids[ids.columns[0]].alias("customer_id")), "customer_id", "left_semi")


# Operations on given rows: each takes (store, rows) and returns what it did.
OPERATIONS = {
    "score_customers": _score_listed,
    "action_alerts": publish.publish_alerts_mark_actioned,
    "create_customers": lambda store, rows: customer_ops.onboard_customers(store, rows).outcomes,
    "update_customers":
        lambda store, rows: customer_ops.patch_and_rescore(store, rows).customers.join(
            rows.select("customer_id"), "customer_id", "left_semi"),
    "delete_customers": lambda store, rows: customer_ops.delete_customers(store, rows).deleted,
    "apply_changes": customer_ops.apply_changes,
    "load_seeds": takeover.load_seeds,
    "take_over": takeover.take_over,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m churnwise", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder of <table>.parquet extracts")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--store", help="persistent snapshot store for the stateful jobs")
    parser.add_argument("--rows", help="Parquet rows for an everyday operation")
    parser.add_argument("--auto-size", action="store_true",
                        help="size scan and shuffle partitions from the input folder's size")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted([*JOBS, *OPERATIONS])))
        return 0
    if args.job not in {*JOBS, *OPERATIONS} or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder")
    if args.job in OPERATIONS and not (args.store and args.rows):
        parser.error(f"{args.job} needs --store and --rows")
    from pyspark.sql import SparkSession

    from churnwise.session import configure, configure_for_input, input_bytes, local_session
    active = SparkSession.getActiveSession()
    spark = configure(active) if active else local_session()
    if args.auto_size:
        configure_for_input(spark, input_bytes(spark, args.folder))
    if args.store:
        from churnwise.sources.store import SnapshotStore
        jobs = _store_jobs()
        if args.job not in {*jobs, *OPERATIONS}:
            parser.error(f"--store applies to {', '.join(sorted([*jobs, *OPERATIONS]))}")
        store = SnapshotStore.create(spark, args.store, args.folder)
        if args.job in OPERATIONS:
            result = OPERATIONS[args.job](store, spark.read.parquet(args.rows))
        else:
            result = jobs[args.job](store, args.folder)
    else:
        result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

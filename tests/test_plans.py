"""Physical plans: pruned scans, no Python in JVM-only jobs, removed joins."""

import re

from enrichkit.plans import customers, spend, visits


def plan_text(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_aggregate_scans_read_two_columns(spark, sf001, capsys):
    text = plan_text(visits.site_counts_job(spark, sf001), capsys)
    assert re.findall(r"ReadSchema: (.*)", text) == ["struct<username:string,site:string>"]
    text = plan_text(spend.amount_totals_job(spark, sf001), capsys)
    assert re.findall(r"ReadSchema: (.*)", text) == ["struct<username:string,amount:decimal(18,2)>"]


def test_partial_aggregation_before_shuffle(spark, sf001, capsys):
    text = plan_text(visits.site_counts_job(spark, sf001), capsys)
    head = text.split("\n\n")[0]
    assert head.index("Exchange") < head.rindex("HashAggregate")


def test_final_table_plan_is_jvm_only_and_drops_count_join(spark, sf001, capsys):
    text = plan_text(customers.customer_end_to_end_job(spark, sf001), capsys)
    assert "PythonUDF" not in text and "EvalPython" not in text and "MapInPandas" not in text
    assert "site_visits" not in text
    assert "purchases" in text and "api_responses" in text


def test_count_join_kept_when_asked(spark, sf001, capsys):
    text = plan_text(customers.final_customers_with_count_job(spark, sf001), capsys)
    assert "site_visits" in text


def test_reports_need_no_row_copies_for_distinct_counts(spark, sf001, capsys):
    from enrichkit.plans import audit, profiles
    jobs = [visits.visits_per_site_job, visits.daily_active_visitors_job, spend.daily_spend_job,
            spend.transactions_by_file_job, audit.user_activity_summary_job,
            profiles.duplicate_profiles_job]
    for job in jobs:
        assert "Expand" not in plan_text(job(spark, sf001), capsys), job.__name__

"""Plan checks: the jobs stay distributed and JVM-side.

Every job below is planned on the smallest tables and its physical plan is checked for
the shapes that do not scale: a cartesian product or nested-loop join, a row-at-a-time
Python UDF (the Arrow-batched helpers plan as ``ArrowEvalPython``), and a window
without partition columns over more than a limited number of rows, which would put a
whole table into one task. Jobs that write files or parse pages while being built are
covered by their own tests.
"""

from __future__ import annotations

import os

import pytest

from dirloom.operators import contacts, dedup, fetch_log, html_pages, listings, records

JOBS = {
    "clean_text_values": contacts.clean_text_values,
    "clean_phone_values": contacts.clean_phone_values,
    "phone_match_keys": contacts.phone_match_keys,
    "clean_email_values": contacts.clean_email_values,
    "canonical_url_values": contacts.canonical_url_values,
    "distinct_entity_values": contacts.distinct_entity_values,
    "distinct_entity_phones": contacts.distinct_entity_phones,
    "distinct_entity_emails": contacts.distinct_entity_emails,
    "distinct_entity_urls": contacts.distinct_entity_urls,
    "external_link_split": contacts.external_link_split,
    "shared_phone_keys": contacts.shared_phone_key_report,
    "email_domain_counts": contacts.email_domain_report,
    "top_website_hosts": contacts.top_website_host_report,
    "approx_distinct_hosts": contacts.approx_distinct_host_report,
    "company_name_keys": dedup.company_name_keys,
    "identity_key_expansion": dedup.identity_key_expansion,
    "page_snapshot_scan": fetch_log.page_snapshot_scan,
    "fetch_status_by_run": fetch_log.fetch_status_by_run,
    "refetched_addresses": fetch_log.refetched_addresses,
    "fetch_failures_by_hour": fetch_log.fetch_failures_by_hour,
    "page_kind_volume": fetch_log.page_kind_volume,
    "classify_page_urls": fetch_log.classify_page_urls,
    "late_fetch_audit": fetch_log.late_fetch_audit,
    "quarantine_fetch_rows": fetch_log.quarantine_fetch_rows,
    "validate_runs": fetch_log.validate_runs,
    "approx_html_size_quantiles": fetch_log.approx_html_size_quantiles,
    "page_element_tree": html_pages.page_element_tree,
    "jsonld_objects": html_pages.jsonld_object_rows,
    "pagination_link_extraction": listings.pagination_link_extraction,
    "flatten_records": records.flatten_records,
    "missing_director_audit": records.missing_director_audit,
    "run_record_stats": records.run_record_stats,
    "records_per_category": records.records_per_category,
    "activity_type_counts": records.activity_type_counts,
    "cross_run_companies": records.cross_run_companies,
}

# Operators that bound their output by a literal row count (a top-k report, for one).
LIMITS = {"TakeOrderedAndProject", "GlobalLimit", "CollectLimit"}


def plan_nodes(node):
    """Every node of a physical plan, looking through adaptive execution's wrapper."""
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.inputPlan()
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from plan_nodes(children.apply(i))


def plan_problems(df) -> list[str]:
    found = []
    for node in plan_nodes(df._jdf.queryExecution().executedPlan()):
        name = node.nodeName()
        if name in {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"}:
            found.append(name)
        bounded = any(n.nodeName() in LIMITS for n in plan_nodes(node))
        if name == "Window" and node.partitionSpec().isEmpty() and not bounded:
            found.append("unpartitioned Window")
    return found


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_scales(spark, name):
    assert plan_problems(JOBS[name](spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))) == []


def test_problems_are_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    ranked = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert plan_problems(ranked) == ["unpartitioned Window"]
    assert plan_problems(spark.range(10).orderBy("id").limit(3).withColumn("r", F.row_number().over(Window.orderBy("id")))) == []
    crossed = spark.range(3).crossJoin(spark.range(4).withColumnRenamed("id", "other"))
    assert plan_problems(crossed) != []

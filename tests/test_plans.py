"""Plan shape: one JSON parse per record, no shuffle for resource pages, no Python in plans."""

from linkscope.plans import crawl, stored


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_payload_parsed_once(spark, sf0001):
    plan = crawl.anchor_counts(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_link_rich_pages_do_not_shuffle_after_scan(spark, sf0001):
    plan = crawl.link_rich_pages(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and "Join" not in plan


def test_no_python_evaluation(spark, sf0001):
    for q in (crawl.anchor_counts, crawl.host_anchor_counts, crawl.link_rich_pages, stored.merge_counts):
        plan = _plan(q(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns(spark, sf0001):
    plan = _plan(stored.merge_counts(spark, sf0001))
    assert "ReadSchema: struct<file_name:string,line:string>" in plan


def test_anchor_counts_combine_before_one_shuffle(spark, sf0001):
    df = crawl.anchor_counts(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    hashed = [line for line in plan.splitlines() if "Exchange hashpartitioning(anchor" in line]
    assert len(hashed) == 1

"""URL templates over whole paths, and what they recover of verdicts that they were not shown."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeload.llm import url_templates

PAGES = "host string, path string, unwanted boolean"


def test_branches_that_differ_far_down_are_judged_apart(spark):
    pages = [("h", f"/a/b/c/d/{part}/{i}/e", part == "ads") for part in ("ads", "news") for i in range(40)]
    pages += [("h", "/a/b/c/d/e/f/g/h", None), ("h", "", None), ("h", None, True), (None, "/a", True)]
    got = url_templates.judge_templates(spark.createDataFrame(pages, PAGES)).select("template", "rejected").distinct().collect()
    assert {tuple(r) for r in got} == {
        ("/a/b/c/d/ads/*/e", True), ("/a/b/c/d/news/*/e", False), ("/a/b/c/d/e/f/g/h", False), ("/", False), (None, None)
    }


def test_templates_recover_hidden_rule_verdicts(spark):
    rules = [("allow", "org/"), ("block", "org/shop/deals/"), ("block", "bad.org/")]
    hosts, sections = ["good.org", "www.good.org", "bad.org"], ["shop/deals", "shop/help", "news/today", "about"]
    urls = [(f"http://{h}/{s}/{i}",) for h in hosts for s in sections for i in range(60)]
    pages = spark.createDataFrame(urls, "url string").select(
        "url", url_templates.host_of(F.col("url")).alias("host"), url_templates.path_of(F.col("url")).alias("path")
    )
    verdict = url_templates.longest_rule(F.col("host"), F.col("path"), rules)["verdict"] == "block"
    hidden = F.crc32(F.col("url").cast("binary")) % 4 != 0
    judged = url_templates.judge_templates(pages.withColumn("truth", verdict).withColumn("unwanted", F.when(~hidden, verdict)))
    unseen = judged.where("unwanted is null")
    assert unseen.count() > 400
    assert unseen.where("rejected != truth").count() == 0


def test_no_pages_and_clashing_columns(spark):
    pages = spark.createDataFrame([("h", "/a", True, 1, 2, 3)], PAGES + ", template int, rejected int, left int")
    assert url_templates.judge_templates(pages.limit(0)).count() == 0
    row = url_templates.judge_templates(pages).first()
    assert (row.template, row.rejected, row.left) == ("/a", False, 3)

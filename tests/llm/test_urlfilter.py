import time

from tablewright.llm.urlfilter import RULES, build_cascade, judge_urls

SCHEMA = "verdict string, host string, path string"


def test_longest_rule_wins(spark):
    urls = ["https://WWW.Example.com/en/a?b#c", "http://blog.example.com/en/x", "http://example.com/en", "http://a.net/es/1",
            "http://a.net/es", "http://b.org/fr/", "http://net/fr/", None, "no scheme", "http://x.com", "a://b.COM/x/://c", "http://É.net/fr/#/x",
            "http://com.", "http://x.com?/en/"]
    rows = judge_urls(spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, key string"),
                      spark.createDataFrame(RULES, SCHEMA)).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in rows] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"), ("net/es/", "block"), (None, "allow"),
        (None, "allow"), ("net/fr/", "block"), (None, "allow"), (None, "allow"), (None, "allow"), ("com/", "allow"), ("net/fr/", "block"),
        (None, "allow"), (None, "allow")]
    assert (rows[0].host, rows[0].path, rows[7].host, rows[11].host) == ("www.example.com", "/en/a", "", "É.net")


def test_cascade_is_exact_for_its_universe(spark):
    universe = spark.range(6000).selectExpr("concat('k', id) key")
    listed = universe.where("crc32(cast(key as binary)) % 5 = 0")
    cascade = build_cascade(listed, universe)
    assert len(cascade.levels) > 2
    wrong = universe.where(cascade.holds(universe.key) != (universe.key.isin([r.key for r in listed.collect()])))
    assert wrong.count() == 0
    assert build_cascade(listed.limit(0), universe).levels == ()


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/fr/x")], "page_id long, url string")
    assert judge_urls(pages.limit(0), spark.createDataFrame(RULES, SCHEMA)).count() == 0
    assert judge_urls(pages, spark.createDataFrame([], SCHEMA)).first().verdict == "allow"


def test_deep_urls_cost_no_more_than_the_rules(spark):
    deep = ["http://a.net/fr/" + "x/" * 4000, "http://" + "a." * 4000 + "example.com/en/" + "y/" * 4000]
    pages = spark.createDataFrame(list(enumerate(deep)), "page_id long, url string")
    start = time.perf_counter()
    rows = judge_urls(pages, spark.createDataFrame(RULES, SCHEMA)).orderBy("page_id").collect()
    assert [r.rule for r in rows] == ["net/fr/", "example.com/en/"] and time.perf_counter() - start < 20

"""Url rules and the filter cascade."""

from marquee.llm import url_filter

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("block", "com/de/")]
SCHEMA = "page_id long, url string, host string"


def test_cascade_is_exact(spark):
    keys = [(f"host{i}.net", i % 7 == 0) for i in range(5000)] + [(None, True), ("", False)]
    df = spark.createDataFrame(keys, "key string, listed boolean")
    cascade = url_filter.build_cascade(df, bits_per_key=4, hashes=2)
    assert len(cascade.levels) > 2
    got = url_filter.is_listed(df, "key", cascade, "found").collect()
    assert all(r["listed"] == r["found"] for r in got) and len(got) == len(keys)
    none = url_filter.build_cascade(df.filter("not listed"))
    assert url_filter.is_listed(df, "key", none, "found").filter("found").count() == 0


def test_rules_and_hosts(spark, monkeypatch):
    urls = {"https://A.Example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
            "http://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
            "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
            "http://example.org": ("example.org", "", None, "allow"),
            "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
            "http://x.com/de/1": ("x.com", "/de/1", "com/de/", "block"),
            "http://x.com/en/1": ("x.com", "/en/1", None, "block"),  # its host's only ruled page is blocked
            "http://y.com/en?a=http://x.com/de/": ("y.com", "/en", None, "allow"),
            "no url": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], SCHEMA)
    for largest in (url_filter.LARGEST_CASCADE, -1):  # the second way joins
        monkeypatch.setattr(url_filter, "LARGEST_CASCADE", largest)
        got = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(pages, RULES).collect()}
        assert got == dict(enumerate(urls.values()))
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0

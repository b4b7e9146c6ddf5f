"""URL rules, and verdicts that aliases share."""

from rulewatch.llm.url_filters import judge_pages

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "bad.org", "/")]
SCHEMA = "page_id long, url string, html string, rule string, host int"


def judged(spark, pages, **more):
    rows = [(i, *(p if isinstance(p, tuple) else (p, None)), "x", 1) for i, p in enumerate(pages)]
    got = judge_pages(spark.createDataFrame(rows, SCHEMA), RULES, **more).orderBy("page_id").collect()
    assert len(got) == len(pages)
    return [(r.host, r.path, r.rule, r.verdict) for r in got]


def test_longest_rule_wins(spark):
    assert judged(spark, [
        "https://m.Example.com/en/1?x=/fr/", "http://a.www.example.com/en/", "http://example.com/EN/", "http://xexample.com/en/",
        "http://other.org/a#b://c", None, "no scheme", "http://example.com", "x://bad.org/?q", "http://bad.org:80/",
    ]) == [
        ("m.example.com", "/en/1", "example.com/en/", "block"), ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("example.com", "/EN/", "com/", "allow"), ("xexample.com", "/en/", "com/", "allow"),
        ("other.org", "/a", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("example.com", "", None, "allow"), ("bad.org", "/", "bad.org/", "block"), ("bad.org:80", "/", None, "allow")]


def test_aliases_share_blocks_unless_one_is_allowed(spark):
    pages = [
        ("http://mirror.org/a", '<LINK href="https://bad.org/a" rel="canonical">'),
        ("https://mirror.org/a#part", None),
        ("http://hop.org/x/y", "<meta http-equiv=refresh content='0; url=/z'>"),
        ("http://hop.org/z", '<link rel=canonical href=//bad.org/z>'),
        ("http://both.org/1", '<link rel="canonical" href="http://bad.org/1">'),
        ("http://seen.org/", None),
        ("http://alone.org/", '<link rel="stylesheet" href="http://bad.org/s.css">'),
    ]
    redirects = spark.createDataFrame([("http://both.org/1", "http://fine.com/1"), ("http://seen.org/", "http://bad.org/"),
                                       (None, "http://bad.org/")], "from_url string, to_url string")
    assert [v for *_, v in judged(spark, pages, redirects=redirects)] == [
        "block", "block", "block", "block", "allow", "block", "allow"]


def test_empty_table(spark):
    assert judged(spark, []) == []

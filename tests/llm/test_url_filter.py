"""Address parts, rules and the trained model.  All addresses and labels are made up for the tests."""

import random

from pyspark.sql import functions as F

from tunelake.llm import jobs, url_filter

RULES = jobs.URL_RULES

ADDRESSES = [
    # url, host, path, rule, verdict of the rule
    ("http://WWW.Example.NET/en/1?x=1", "www.example.net", "/en/1", "example.net/en/", "allow"),
    ("https://example.net/EN/1#a/b", "example.net", "/EN/1", "net/", "block"),
    ("https://badexample.net/en/1", "badexample.net", "/en/1", "net/", "block"),
    ("ftp://a.b.org/fr/?q=http://c.net/", "a.b.org", "/fr/", "org/fr/", "allow"),
    ("http://example.com/de", "example.com", "/de", None, None),
    ("http://x.example.com/de/2\n3", "x.example.com", "/de/2\n3", "example.com/de/", "block"),
    ("http://É.example.com?a=b://c.net/", "É.example.com", "", None, None),
    ("://net/", "net", "/", "net/", "block"),
    ("no address", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def test_parts_and_rules(spark):
    """The longest rule decides; an address without a scheme has no parts; odd rows are judged, not lost."""
    long = "http://a.org/" + "x/" * 50_000
    rows = [(i, a[0], "h", "p") for i, a in enumerate(ADDRESSES)] * 2 + [(None, long, "", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, host string, features string")
    found = url_filter.judge_urls(pages, RULES, url_filter.train(pages.select("url", F.lit(None).alias("blocked"))))
    got = sorted([tuple(r)[:5] for r in found.where("page_id is not null").collect()], key=str)
    assert got == sorted([(i, h, p, r, v or "allow") for i, (_, h, p, r, v) in enumerate(ADDRESSES)] * 2, key=str)
    assert found.where("page_id is null").count() == 1
    assert url_filter.judge_urls(pages.limit(0), [], url_filter.UrlModel(None, 1.0)).count() == 0


def test_model_learns_how_bad_addresses_look(spark):
    """Half of the addresses are long, numeric and full of parameters; the model tells unseen ones apart."""
    pick = random.Random(5)
    good = lambda i: f"https://{pick.choice(['news', 'blog', 'city'])}.site{i % 9}.org/story-{pick.choice('abcdef')}"
    bad = lambda i: f"http://win-{i}-{pick.randrange(10**6)}.site{i % 9}.org/{pick.randrange(10**9)}/{i}?a={i}&b=2&c=3"
    rows = [((good, bad)[i % 2](i), bool(i % 2)) for i in range(600)]
    frame = spark.createDataFrame(rows, "url string, blocked boolean")
    model = url_filter.train(frame.limit(400))
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows[400:])] + [(-1, None, None)], "page_id bigint, url string, blocked boolean")
    verdicts = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, [], model).collect()}
    right = sum((verdicts[i] == "block") == r[1] for i, r in enumerate(rows[400:]))
    assert right >= 195 and verdicts[-1] in ("allow", "block")


def test_labels_reach_addresses(spark):
    """The number that ends a path names the labelled document."""
    pages = spark.createDataFrame([(f"http://a.org/en/{end}",) for end in ("1", "2.html", "3/?x=9", "4#5", "x", "1" * 30)], "url string")
    labels = spark.createDataFrame([(1, 0, 0), (2, 1, 1), (3, 1, 0), (4, None, 0), (5, 0, 0)], "doc_id bigint, quality int, toxic int")
    found = {r.url.split("/en/")[1]: r.blocked for r in jobs.labelled_urls(pages, labels).collect()}
    assert found == {"1": True, "2.html": True, "3/?x=9": False, "4#5": None}

import random

from gazetteer.llm.url_lists import canonical, host_of, judge_urls, path_of
from pyspark.sql import functions as F

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]


def split_url(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, rest = rest[:end], rest[end:]
    path = rest[:min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path


def judge(url, listed):
    host, path = split_url(url)
    fitting = []
    for rule, verdict in RULES:
        site, _, start = rule.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            fitting.append((len(rule), rule, verdict))
    address = host.removeprefix("www.") + path.rstrip("/")
    is_listed = bool(host) and address in listed
    rule, verdict = max(fitting)[1:] if fitting else (None, "block" if is_listed else "allow")
    return host, path, rule, verdict, is_listed


def made_up_urls():
    rng = random.Random(3)
    urls = [None, "", "example.com/en/", "http://", "http:///en/", "http://EXAMPLE.com/en/x", "http://example.com",
            "https://notexample.com/en/", "http://a.net/es/#/fr/", "http://a.net?x=/es/", "http://É.net/es/",
            "x://http://example.com/en/", "http://net/es/", "http://a..com/", "http://" + "a." * 500 + "net/es/",
            "http://x.org/" + "p" * 5000, "\nhttp://a.com/\n"]
    hosts = ["example.com", "www.example.com", "m.www.example.com", "b.net", "c.org", "www.c.org", "WWW.d.org"]
    return urls + [f"http://{rng.choice(hosts)}/{rng.choice(['en', 'es', 'fr'])}{rng.choice(['', '/', '/p', '?q'])}"
                   for _ in range(300)]


def test_matches_plain_rules(spark):
    urls = made_up_urls()
    listed = ["c.org/en", "d.org/es", "b.net/fr", "b.net/fr", None]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, host string")
    rows = judge_urls(pages, RULES, spark.createDataFrame([(a,) for a in listed], "address string")).collect()
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict, r.is_listed) for r in rows}
    assert len(rows) == len(urls)
    assert found == {i: judge(u, set(listed)) for i, u in enumerate(urls)}


def test_long_lists_lose_no_address(spark):
    pages = spark.range(5000).select(F.col("id").alias("page_id"), F.format_string("http://s%d.org/p", "id").alias("url"))
    listed = pages.where("page_id % 3 = 0").select(canonical(host_of(F.col("url")), path_of(F.col("url"))).alias("address"))
    blocked = judge_urls(pages, RULES, listed).where("verdict = 'block'")
    assert {r.page_id for r in blocked.collect()} == set(range(0, 5000, 3))


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id int, url string")
    nothing = spark.createDataFrame([], "address string")
    assert judge_urls(pages, RULES, nothing).count() == 0
    one = spark.createDataFrame([(1, "http://a.org/")], "page_id int, url string")
    assert judge_urls(one, RULES, nothing).first().verdict == "allow"

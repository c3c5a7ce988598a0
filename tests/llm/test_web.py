import datetime
import random

from callmetrics.llm import revisits, url_rules

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), (None, "/", "block")]


def test_rules_against_plain_matching(spark):
    urls = [
        None, "", "no scheme/es/", "http://Example.ORG/es/1", "http://a.example.org/en/12?x#y", "https://notexample.org/es/", "http://example.org",
        "http://example.org?/es/", "http://x.com/fr/", "http://x.com/fr", "http://com/fr/", "http://" + "a." * 100 + "com/fr/" + "z" * 5000, "http://x.com/fr/",
    ]
    df = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")

    def expected(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = rest
        for sign in "/?#":
            host = host.split(sign)[0]
        path = rest[len(host) :].split("?")[0].split("#")[0]
        host = host.lower()
        fits = [r for r in RULES if r[0] and (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        return host, path, best and best[0] + best[1], best[2] if best else "allow"

    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge(df, rules).collect()}
    assert got == {i: expected(u) for i, u in enumerate(urls)}
    assert url_rules.judge(df, rules.where("false")).where("verdict = 'allow' and rule is null").count() == len(urls)
    assert url_rules.judge(df.where("false"), rules).count() == 0


def test_site_rules(spark, scratch):
    urls = ["http://a.org/x", "https://www.example.org/es/1", "http://example.org/en/12", "http://b.com/de/", "http://b.com/en/", None]  # made up
    spark.createDataFrame([*enumerate(urls)], "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_pages(spark, scratch).collect()}
    assert got == {0: ("org/", "allow"), 1: ("example.org/es/", "block"), 2: ("example.org/en/1", "block"), 3: ("com/de/", "block"), 4: (None, "allow"), 5: (None, "allow")}


def test_revisits_against_a_scan(spark):
    """Made-up captures; one address holds most of them."""
    day = lambda n: datetime.datetime(2024, 1, 1) + datetime.timedelta(days=n)
    records = [(i, "http://Hot.example:80/#top", day(i), "response" if i % 7 == 0 else "revisit", 200 if i % 7 == 0 else 304, {"ETag": '"a"', "Date": str(i), "Content-Length": str(i)}, f"d{i}") for i in range(200)]
    records += [
        (900, "http://b.example/x", day(1), "revisit", 304, None, None), (901, "http://b.example/x", day(2), "response", 404, None, "d"),
        (902, "http://b.example/x", day(3), "revisit", 304, {}, None), (903, None, None, "revisit", 304, {}, None),
        (904, "http://hot.example/", day(500), "revisit", 304, {"etag": 'W/"b"'}, None), (905, "http://hot.example/", day(501), "revisit", 304, {"etag": 'W/"a"', "X": "new"}, None),
    ]
    schema = "record_id long, url string, fetched_at timestamp, kind string, status int, headers map<string,string>, payload_digest string"
    df = spark.createDataFrame(records, schema)
    got = {r.record_id: r for r in revisits.resolve_revisits(df.repartition(5)).collect()}
    assert len(got) == sum(r[3] == "revisit" for r in records)
    assert all(got[i].response_id == i // 7 * 7 and got[i].outcome == "resolved" for i in range(200) if i % 7)
    assert got[8].headers == {"etag": '"a"', "date": "8", "content-length": "7"}
    assert {i: got[i].outcome for i in range(900, 906) if i in got} == {900: "no response", 902: "no response", 903: "no response", 904: "changed", 905: "resolved"}
    assert got[905].headers["x"] == "new" and got[905].response_id == 196
    assert revisits.resolve_revisits(df.where("false")).count() == 0


def test_ties_and_repeated_records(spark):
    """Made-up captures with few different times, ids that decide between equal ones, and repeated rows."""
    pick = random.Random(6)
    start = datetime.datetime(2024, 1, 1)
    records = [(i, f"http://site.example/{pick.choice('aab')}", start + datetime.timedelta(days=pick.randrange(12)), pick.choice(["response", "revisit", "revisit", "metadata"]), 200, {}, str(i), "x") for i in range(300)]
    records += records[:40]
    schema = "record_id long, url string, fetched_at timestamp, kind string, status int, headers map<string,string>, payload_digest string, response_id string"
    found = revisits.resolve_revisits(spark.createDataFrame(records, schema).repartition(6)).collect()

    def before(r):
        earlier = [x for x in records if x[3] == "response" and x[1] == r[1] and (x[2], x[0]) < (r[2], r[0])]
        return max(earlier, key=lambda x: (x[2], x[0]), default=(None,))[0]

    assert sorted((r.record_id, r.response_id or -1) for r in found) == sorted((r[0], before(r) if before(r) is not None else -1) for r in records if r[3] == "revisit")

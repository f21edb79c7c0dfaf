from drillyard.llm import url_rules

HOST_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]
URLS = [
    None, "", "example.com/en/x", "http://example.com", "http://example.com/", "HTTP://WWW.Example.COM/en/a?b=/c", "https://a.www.example.com/en/",
    "https://myexample.com/en/1", "http://shop.net/es/2#x", "http://net/fr/", "http://a.net/ES/", "http://a.net/fr", "x://y://z.com/en/", "http://casino-win.org/a",
    "http://casino-win.com/a", "http://a.org/casino/", "http://com?x", "http://ü.example.com/en/é", "http://casinos.org/", "http://a.net/es/2",
]


def expected(url):
    rest = (url or "").partition("://")[2]
    cut = min([k for k in map(rest.find, "/?#") if k >= 0], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = []
    for verdict, rule in HOST_RULES:
        own, _, start = rule.partition("/")
        if (host == own or host.endswith("." + own)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_longest_host_rule_decides(spark):
    rules = [url_rules.host_rule(*r) for r in HOST_RULES] + [url_rules.word_rule("block", "casino")]
    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(URLS)], "page_id bigint, url string, host string")
    rows = url_rules.judge_urls(pages, rules).collect()
    assert len(rows) == len(URLS)
    for r in rows:
        host, path, rule, verdict = expected(URLS[r["page_id"]])
        assert (r["host"], r["path"]) == (host, path)
        if rule:
            assert (r["rule"], r["verdict"]) == (rule, verdict)
        else:
            assert r["verdict"] == ("block" if "casino" in host.replace("-", ".").split(".") else "allow")


def test_rules_are_filed_under_their_rarest_literal(spark):
    places = spark.createDataFrame([("shop.example.com/en/",), ("a.example.com/de/",), ("b.com/en/",)], "place string")
    index = url_rules.rule_index([url_rules.host_rule("block", "shop.example.com/en/"), url_rules.Rule("any", "allow", ".")], places)
    assert {r["name"]: r["token"] for r in index.collect()} == {"shop.example.com/en/": "shop", "any": ""}


def test_no_pages(spark):
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id bigint, url string"), [url_rules.word_rule("block", "casino")]).count() == 0

import random

from pricelake.llm.url_rules import UrlRules, judge_urls, split_url

RULES = [
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"),
    ("block", "a.example.org/"), ("allow", "a.example.org/x/y"),
]


def by_scan(host: str, path: str):
    """The longest fitting rule by testing each."""
    fit = [
        (len(rule), len(rule.partition("/")[0]), rule, verdict)
        for verdict, rule in RULES
        if ("." + host).endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])
    ]
    return max(fit)[2:] if fit else (None, None)


def test_split_url():
    assert split_url("HTTP://WWW.Exämple.ORG:80/A/b?x=/c#d") == ("www.exämple.org:80", "/A/b")
    assert split_url("http://a.org?x") == ("a.org", "")
    assert split_url("x://y.org/z://q#") == ("y.org", "/z://q")
    assert split_url(None) == split_url("no scheme/x") == ("", "")


def test_trie_equals_scan_of_all_rules():
    rng = random.Random(3)
    trie = UrlRules(RULES)
    for _ in range(5000):
        host = ".".join(rng.choice(["a", "b", "example", "org", "com", "", "xorg"]) for _ in range(rng.randint(1, 4)))
        path = "".join(rng.choice(["/", "/es", "/en", "/1", "1", "/x/", "/y", "/de/", "/fr/"]) for _ in range(rng.randint(0, 4)))
        path = path if path.startswith("/") else ""
        assert trie.find(host, path) == by_scan(host, path), (host, path)


def test_judge_keeps_every_row(spark):
    rows = [(1, "http://www.example.org/en/12", "x"), (1, "http://www.example.org/en/12", "x"), (None, None, None), (4, "http://b.net", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, host string")
    found = sorted((tuple(r) for r in judge_urls(pages, RULES, "block").collect()), key=str)
    assert found == [
        (1, "www.example.org", "/en/12", "example.org/en/1", "block"),
        (1, "www.example.org", "/en/12", "example.org/en/1", "block"),
        (4, "b.net", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    assert judge_urls(pages.limit(0), RULES).count() == 0

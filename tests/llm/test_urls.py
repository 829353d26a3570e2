from marquee.llm.urls import count_terms, fitting_rule, index_rules, judge_urls, split_url, vocabulary


def test_host_and_path():
    assert split_url("HTTPS://Www.Ä.Example.COM:80/De/x?y#z") == ("www.Ä.example.com:80", "/De/x")
    assert split_url("http://a.b#c/d") == ("a.b", "")
    assert split_url("http://a?u=http://b/c") == ("a", "")
    assert split_url("a.b/c") == split_url(None) == split_url("") == ("", "")


def test_longest_rule_for_the_host_or_a_parent():
    rules = index_rules([("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")])
    assert fitting_rule("a.example.net", "/en/1", rules) == ("example.net/en/", "allow")
    assert fitting_rule("example.net", "/de/1", rules) == ("net/", "block")
    assert fitting_rule("myexample.net", "/en/1", rules) == ("net/", "block")
    assert fitting_rule("example.net", "", rules) is None
    assert fitting_rule("a.org", "/fr/", rules) == ("org/fr/", "allow")
    assert fitting_rule("a.organic", "/fr/", rules) is None


def test_terms_count_once_and_only_as_words():
    terms = vocabulary(["porn"], ["casino", "poker"])
    assert count_terms("http://casino.x/poker-CASINO/popcorn/pornography", terms) == (0, 2)
    assert count_terms("http://x/porn", terms) == (1, 0)


def test_verdicts_of_odd_rows(frame):
    rows = [(1, None, "u"), (2, "", "u"), (3, "http://x.com/porn/" + "a" * 100_000, "u"), (4, "http://x.com/free/en", "u"),
            (5, "http://x.com/free?q=casino", "u"), (6, "http://x.net/", "u"), (6, "http://x.net/", "u"),
            (None, "http://example.com/de/", "u")]
    got = judge_urls(frame(rows, "page_id long, url string, verdict string")).collect()
    assert sorted((r.page_id or 0, r.rule, r.verdict) for r in got if r.page_id != 6) == [
        (0, "example.com/de/", "block"), (1, None, "allow"), (2, None, "allow"), (3, None, "block"), (4, None, "allow"),
        (5, None, "block")]
    assert [r.rule for r in got if r.page_id == 6] == ["net/", "net/"]
    assert judge_urls(frame([], "page_id long, url string")).collect() == []

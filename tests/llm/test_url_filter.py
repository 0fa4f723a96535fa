"""URL verdicts against the rules and the list applied one by one, and a plan without Python."""

import re

from voxpop.llm import url_filter


def expected(url, listed, rules):
    match = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1], match[2]) if match else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [r for r in rules if (host == r.domain or host.endswith("." + r.domain)) and path.startswith(r.path)]
    if fitting:
        rule = max(fitting, key=lambda r: len(r.domain + r.path))
        return host, path, rule.domain + rule.path, rule.verdict
    return host, path, None, "block" if url in listed else "allow"


def test_verdicts(table):
    urls = [None, "", "no scheme", "http://", "http://a.org", "http://A.Example.ORG/es/1?x=http://com/de/", "https://example.org/en/12",
            "http://notexample.org/es/", "https://x.com/de/a", "https://com/fr/", "ftp://u@h.net:80/p#://org/", "http://É.net/A",
            *(f"https://site{i}.net/page/{i}" for i in range(300))]
    listed = {u for i, u in enumerate(urls) if i >= 12 and i % 3 == 0}
    pages = table([(i, u, "mine") for i, u in enumerate(urls)] + [(5, urls[5], "mine")], "page_id long, url string, listed string")
    unwanted = table([(u,) for u in [*listed, *listed, None, "junk"]], "url string")
    judged = url_filter.judge_urls(pages, unwanted, url_filter.PAGE_RULES)
    got = judged.collect()
    assert len(got) == len(urls) + 1
    for r in got:
        assert tuple(r)[1:] == expected(urls[r.page_id], listed, url_filter.PAGE_RULES)
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_canonical_urls_ignore_what_does_not_change_the_page(table):
    variants = ["http://www.A.net/p/", "https://a.net:443/p#top", "https://a.net/p?utm_source=x", "http://a.net/p?&"]
    listed = table([("https://a.net/p",)], "url string")
    got = url_filter.judge_urls(table(list(enumerate(variants)), "page_id long, url string"), listed, ()).collect()
    assert {r.verdict for r in got} == {"block"}


def test_empty_tables(table):
    none = table([], "page_id long, url string")
    assert url_filter.judge_urls(none, none, ()).collect() == []
    one = table([(1, "http://a.net/")], "page_id long, url string")
    assert [r.verdict for r in url_filter.judge_urls(one, none, ()).collect()] == ["allow"]

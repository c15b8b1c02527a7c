"""Rules and URL parts against plain Python, and the classifier on sites it has not seen."""

import re

import pytest

from salesmart.llm.url_filter import RULES, judge_urls, labelled_urls, learn_urls

URLS = [None, "", "no scheme/x", "http://A.Example.NET/en/1", "http://example.net/EN/", "http://net", "http://x.net?q#f",
        "https://myexample.com/de/", "https://b.example.com/de/x?y", "ftp://É.ORG/fr/", "http://org/fr", "http://a://b/c",
        "x\ny://h.org/fr/#", "://example.com/de/", "http://notnet/", "http://user@host.org:80/fr/"]


@pytest.fixture(scope="module")
def model(spark):
    return learn_urls(labelled_urls(spark))


def expected(url):
    _, mark, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0] if mark else ""
    path = re.split("[?#]", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for verdict, place in RULES:
        name, _, start = place.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((len(place), place, verdict))
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_parts_and_rules(spark, model):
    rows = [(i, u, "x", 1) for i, u in enumerate(URLS)] + [(None, "http://a.net/", "x", 1)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule int")
    found = judge_urls(pages, model).collect()
    assert len(found) == len(rows)
    for r in found:
        host, path, rule, verdict = expected("http://a.net/" if r.page_id is None else URLS[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")
    assert judge_urls(pages.limit(0), model).collect() == []


def test_unseen_sites(spark, model):
    # Site names made up for the test.
    bad = ["casino-night", "www.cheap-tablets-pills", "live-bets", "adult-stories", "spam-king", "free-casino"]
    good = ["www.ononthe", "blog.thering", "m.ththere", "gardening", "www.reonand", "orchestra", "blog.insthe", "thouan"]
    pages = spark.createDataFrame([(k, f"http://{n}.test/en/{k}7") for k, n in enumerate(bad + good)], "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in judge_urls(pages, model, rules=[]).collect()}
    assert [verdicts[k] for k in range(len(bad + good))] == ["block"] * len(bad) + ["allow"] * len(good)

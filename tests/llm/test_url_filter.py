from __future__ import annotations

from keyflow.llm.url_filter import Rule, host_links, judge_urls, spread

RULES = [Rule("org", "/", "allow"), Rule("a.org", "/x/", "block"), Rule("a.org", "/x/y", "allow"), Rule("bad.com", "/", "block")]
PAGES = "page_id long, url string, html string"


def test_hosts_paths_and_the_longest_rule(spark):
    """The only page of a.org that a rule decides is blocked, so its other pages are too."""
    cases = {
        "http://A.org/x/": ("a.org", "/x/", "a.org/x/", "block"),
        "https://www.a.org/x/yz?q#f": ("www.a.org", "/x/yz", "a.org/x/y", "allow"),
        "x://ba.org/x/": ("ba.org", "/x/", "org/", "allow"),
        "http://a.org": ("a.org", "", None, "block"),
        "http://a.org?x=/x/": ("a.org", "", None, "block"),
        "http://q.net/r?u=http://bad.com/": ("q.net", "/r", None, "allow"),
        "http://É.ORG/\n/x": ("É.org", "/\n/x", "org/", "allow"),
        "no scheme/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    got = judge_urls(spark.createDataFrame([(i, u, None) for i, u in enumerate(cases)], PAGES), RULES).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in got] == list(cases.values())


def test_trust_follows_links_and_distrust_runs_against_them(spark):
    pages = [(1, "http://good.org/", "<a href='https://friend.net/1'>"), (2, "http://friend.net/", '<a HREF = "//next.net">'), (3, "http://next.net/", ""),
             (4, "http://farm.net/", "<a href=http://bad.com/><a href='/home'>"), (5, "http://bad.com/", "<a href='http://victim.net/'>"),
             (6, "http://victim.net/", None), (6, "http://victim.net/", None)]
    got = {r["host"]: (r["verdict"], r["trust"] > 0, r["distrust"] > 0) for r in judge_urls(spark.createDataFrame(pages, PAGES), RULES).collect()}
    assert got == {"good.org": ("allow", True, False), "friend.net": ("allow", True, False), "next.net": ("allow", True, False),
                   "farm.net": ("block", False, True), "bad.com": ("block", False, True), "victim.net": ("allow", False, False)}


def test_a_minority_of_blocked_pages_spreads_distrust(spark):
    """Host names and links are made up for the test."""
    pages = [(i, f"http://a.org/{i}", "") for i in range(9)] + [(9, "http://a.org/x/", ""), (10, "http://a.org", "")]
    pages += [(11, "http://farm.net/", "<a href=http://a.org/x/>"), (12, "http://far.net/", "<a href=http://farm.net/>"), (13, "http://other.net/", "")]
    got = {r["page_id"]: r for r in judge_urls(spark.createDataFrame(pages, PAGES), RULES).collect()}
    assert {i: got[i]["verdict"] for i in range(9, 14)} == {9: "block", 10: "allow", 11: "block", 12: "block", 13: "allow"}
    assert got[10]["trust"] > got[10]["distrust"] > 0


def test_ranks_equal_plain_iteration(spark):
    links = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "c")]
    seeds = {"a": 1.0, "d": 3.0}
    rank = start = {h: w / 4 for h, w in seeds.items()}
    for _ in range(300):  # until nothing changes
        new = {h: 0.15 * w for h, w in start.items()}
        for source, target in links:
            out = sum(s == source for s, _ in links)
            new[target] = new.get(target, 0) + 0.85 * rank.get(source, 0) / out
        rank = new
    got = spread(spark.createDataFrame(links, "source string, target string"),
                 spark.createDataFrame([("trust", h, w) for h, w in seeds.items()], "kind string, host string, weight double"), tolerance=1e-10)
    got = {r["host"]: r["rank"] for r in got.collect()}
    assert got.keys() == rank.keys() and all(abs(got[h] - rank[h]) < 1e-9 for h in rank)


def test_hosts_many_links_away_are_reached(spark):
    """A chain of made-up hosts that ends at a blocked one."""
    pages = [(i, f"http://h{i}.net/", f"<a href=http://h{i + 1}.net/>") for i in range(11)] + [(11, "http://h11.net/", "<a href=http://bad.com/>")]
    pages.append((12, "http://bad.com/", ""))
    got = judge_urls(spark.createDataFrame(pages, PAGES), RULES).collect()
    assert {r["page_id"] for r in got if r["verdict"] == "block"} == set(range(13))


def test_empty_and_extra_columns(spark):
    pages = spark.createDataFrame([(1, "http://a.org/", None, "q", "q")], PAGES + ", host string, verdict string")
    assert [r["verdict"] for r in judge_urls(pages, RULES).collect()] == ["allow"]
    assert judge_urls(pages.limit(0), RULES).collect() == []
    assert host_links(pages).collect() == []

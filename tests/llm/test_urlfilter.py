"""Glob rules over URLs against regular expressions, and odd URLs."""

import random
import re

from clinlake.llm.urlfilter import Automaton, Rule, judge_urls, site_rule


def test_automaton_equals_regular_expressions():
    rng = random.Random(1)
    pick = lambda n, letters: "".join(rng.choice(letters) for _ in range(rng.randrange(n)))
    globs = [pick(9, "ab/**") for _ in range(60)]
    urls = [pick(14, "ab/") for _ in range(300)]
    got = Automaton(globs).matches([u.encode() for u in urls])
    for i, glob in enumerate(globs):
        parts = (re.sub(r"\*", "[^/]*", p) for p in re.split(r"\*\*", glob))
        pattern = re.compile(".*".join(parts))
        assert [bool(pattern.fullmatch(u)) for u in urls] == got[:, i].tolist(), glob


def test_site_rules_and_odd_urls(spark):
    rules = [site_rule("allow", "org", "/"), site_rule("block", "a.org", "/x/"), Rule("*bad**", "block")]
    urls = {
        "http://A.org/x/1?q": ("a.org", "/x/1", "a.org/x/", "block"),
        "http://b.a.org/x": ("b.a.org", "/x", "org/", "allow"),
        "http://ba.org/x/": ("ba.org", "/x/", "org/", "allow"),
        "http://a.org": ("a.org", "", None, "allow"),
        "https://bad.net/#/x": ("bad.net", "/", None, "block"),
        "a.org/x/": ("", "", None, "allow"),
        "x://y?u=z://a.org/": ("y", "", None, "allow"),
        "http://é.org/" + "y" * 5000: ("é.org", "/" + "y" * 5000, "org/", "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(u, 1) for u in urls], "url string, rule int")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(df, rules).collect()}
    assert got == urls
    assert judge_urls(df.limit(0), rules).collect() == []
    assert {r.verdict for r in judge_urls(df, []).collect()} == {"allow"}

"""Chat formatting and URL filters on small tables."""

from __future__ import annotations

import hashlib
import random
import re

from meridian.llm.chat import chat_summary, format_chats, marked_turns, read_turns
from meridian.llm.url_filters import PATTERN_RULES, SITE_RULES, judge_urls, rule_table, site_rule

#: Made-up turns that hold the template's own marks.
TURNS = [("user", r"\### Assistant: </turn> ok"), ("a:b\\", "</turn"), ("assistant", "\\"), ("", "")]
SCHEMA = "conv_id long, turn int, role string, text string"


def test_marks_round_trip():
    assert read_turns(marked_turns(TURNS)) == TURNS


def test_summary(spark):
    rows = [(1, k, role, text) for k, (role, text) in enumerate(TURNS)] + [(2, 0, None, None), (None, 0, "assistant", "x")]
    found = {r.conv_id: r for r in chat_summary(spark.createDataFrame(rows, SCHEMA)).collect()}
    whole = "".join(f"{role}\n{text}\n" for role, text in TURNS)
    assert found[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert (found[1].loss_chars, found[1].formatted_chars) == (1, len(marked_turns(TURNS)))
    assert (found[2].n_turns, found[None].loss_chars) == (1, 1)
    assert chat_summary(spark.createDataFrame([], SCHEMA)).count() == 0


def test_template_that_rewrites_history(spark):
    last_only = lambda turns: "".join(f"[{role}]{text if k == len(turns) - 1 else '...'}\n" for k, (role, text) in enumerate(turns))
    turns = spark.createDataFrame([(1, 0, "user", "question"), (1, 1, "assistant", "answer")], SCHEMA)
    assert [r.rewritten for r in format_chats(turns, last_only).orderBy("position").collect()] == [False, True]


def test_urls(spark):
    urls = ["http://www.example.com/en/1?x", "https://a.EXAMPLE.com/en/", "http://example.com", "x.net/es/", None, "http://b.net/fr/#t", "http://b.org/login?u=1", "http://b.org/blogin"]
    pages = spark.createDataFrame([(k, u, "") for k, u in enumerate(urls + urls[:1])], "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert found == {
        0: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        1: ("a.example.com", "/en/", "example.com/en/", "block"),
        2: ("example.com", "", None, "allow"),
        3: ("", "", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("b.net", "/fr/", "net/fr/", "block"),
        6: ("b.org", "/login", None, "block"),
        7: ("b.org", "/blogin", None, "allow"),
        8: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
    }


def judged_one_by_one(url, rules):
    """Rule and verdict of a URL by trying every rule."""
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url)
    site = found[1].lower() + found[2] if found else ""
    fits = [r for r in rules if re.search(r.pattern, site if r.site else url.lower())]
    best = max((r for r in fits if r.site), key=lambda r: len(r.name), default=None)
    blocked = any(r.verdict == "block" for r in fits)
    return (best.name, best.verdict) if best else (None, "block" if blocked else "allow")


def test_every_rule_tried(spark):
    rng = random.Random(3)
    hosts = ["example.com", "www.example.com", "ads.example.org", "b.net", "my.b.net", "notexample.com", "online-casino.org", "cart.org"]
    paths = ["", "/", "/en/", "/en", "/es/x", "/fr/", "/login", "/wp-login.php", "/cart", "/carts", "/search", "/search/", "/a.torrent", "/online-casino/"]
    urls = [f"{rng.choice(['http://', 'HTTPS://', ''])}{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?q=1', '#en', '?u=http://b.net/es/'])}" for _ in range(600)]
    rules = SITE_RULES + PATTERN_RULES + [site_rule("b.net", "/e", "allow"), site_rule("org", "/", "block")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rule_table(spark, rules)).collect()}
    assert found == {k: judged_one_by_one(url, rules) for k, url in enumerate(urls)}


def test_many_rules_from_a_table(spark):
    rules = spark.range(100_000).selectExpr(
        "concat('site', id, '.org/') as name", "if(id % 2 = 0, 'block', 'allow') as rule_verdict",
        "concat('^(?:[^/]*[.])?site', id, '[.]org/') as pattern", "array(concat('site', id), 'org') as words", "true as site")
    pages = spark.range(0, 100_100, 50).selectExpr("id as page_id", "concat('http://www.site', id + id % 100 div 50, '.org/x') as url")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert len(found) == 2002
    for page, (rule, verdict) in found.items():
        k = page + page % 100 // 50
        assert (rule, verdict) == ((f"site{k}.org/", "allow" if k % 2 else "block") if k < 100_000 else (None, "allow"))

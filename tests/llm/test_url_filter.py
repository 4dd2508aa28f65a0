"""Addresses made up for the tests."""

from forumlens.llm.url_filter import judge_urls


def test_terms_anywhere_in_the_address_and_everyday_words(spark):
    urls = {"http://a.org/search?q=porn": "block", "http://a.org/view.php?cat=hentai": "block", "http://a.org/#casino-poker": "block",
            "http://a.org/farm/free-range": "allow", "http://a.org/track/win-report": "allow", "http://a.org/hot-links?ref=x": "allow",
            "http://adult-education.org/?ref=x": "allow", "http://buy.org/casino/free": "allow",
            "http://free-bets.org/": "block", "http://a.org/?q=cheap+pills": "block", "http://casino-win.org/": "block"}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.verdict for r in judge_urls(pages).collect()} == urls


def test_whole_names_other_languages_and_harmless_addresses(spark):
    urls = {"http://pornhub.com/": "block", "http://www.xvideos.com/v": "block", "http://a.de/pornofilme/1": "block", "http://a.fr/casino/machine-a-sous": "block",
            "http://a.es/apuestas-casino": "block", "http://health.gov/sex-education-for-adult-learners": "allow", "http://bank.com/student-loans?type=loan": "allow",
            "http://pornic.fr/plage": "allow", "http://a.org/specialists": "allow", "http://essex.gov/disputas": "allow"}
    pages = spark.createDataFrame([(u, 7) for u in urls], "url string, _note int")
    judged = judge_urls(pages).collect()
    assert {r.url: r.verdict for r in judged} == urls and {r["_note"] for r in judged} == {7}
    assert [r.verdict for r in judge_urls(pages.limit(1), strict=("hub",), soft=()).collect()] == ["allow"]

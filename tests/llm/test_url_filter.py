"""URL rules against a plain version, and verdicts on addresses the model never saw."""

import re

from vectorloom.llm.url_filter import RULES, fit_url_model, judge_urls, labelled_urls

URLS = [
    None,
    "",
    "no scheme.org/",
    "http://",
    "http://Sub.EXAMPLE.org/es/1?x=/en/",
    "https://example.org/en/12#top",
    "https://example.org/en/2",
    "https://example.org",
    "https://notexample.org/es/",
    "https://a.b.com/fr/9",
    "https://a.com/de/9?u=://x.org/",
    "https://a.com?/fr/",
    "https://com/fr/",
    "ftp://x://y.org/",
    "https://É.org/\nnew line",
]


def plain(url):
    rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/") :])]
    return host, path, max(fits, key=len, default=None)


def test_rules_and_verdicts(spark):
    model = fit_url_model(labelled_urls(spark))
    urls = spark.createDataFrame([(i, u, "x", "x") for i, u in enumerate(URLS)], "page_id long, url string, host string, url_grams string")
    for row in judge_urls(urls, model).collect():
        host, path, rule = plain(URLS[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (RULES[rule] if rule else row.verdict) and row.verdict in ("allow", "block")
    new = {
        "https://www.casino-palace.test/en/77": "block",
        "http://bets4you.test/fr/3": "block",
        "https://adult-shop.test/de/8": "block",
        "http://buy-cheap-pills.test/en/8": "block",
        "https://tionther.test/en/8": "allow",
        "https://www.public-library.test/es/81": "allow",
        "http://blog.thernd.test/de/511#top": "allow",
    }
    table = spark.createDataFrame(list(new.items()), "url string, expected string")
    assert judge_urls(table, model, rules={}).where("verdict <> expected").collect() == []
    assert judge_urls(table.limit(0), model).count() == 0


# Ordinary addresses, made up for the test; none of the names is in the training lists.
HELD_OUT = {
    "block": """royalcasino-games pokerstar-palace slots4fun betsandwins megabetting adult-movies-hd xxxclips pornhouse sexdating-now
        nudephotos escortservice buy-cialis-now viagraonline cheappills24 replica-shop paydayloan spamking popupads-server
        adtracking-net warezworld""",
    "allow": """alphabets pillowcases betterworld wessex-news classicalmusic passengers newsletters countryside-walks cityhall
        readinggroup headphones glassworks documentary physics-lab bakerystreet museum-of-art fishing-club springfield-school
        openstreets chess-openings orchestra translation-tools housing-office marathon-training""",
}


def test_held_out_sites(spark):
    names = [(f"https://www.{site}.org/en/4{k}", verdict) for verdict, sites in HELD_OUT.items() for k, site in enumerate(sites.split())]
    judged = judge_urls(spark.createDataFrame(names, "url string, expected string"), fit_url_model(labelled_urls(spark)), rules={}).collect()
    wrong = [(r.url, r.verdict, round(r.unwanted, 2)) for r in judged if r.verdict != r.expected]
    assert len(wrong) <= 0.1 * len(names), wrong

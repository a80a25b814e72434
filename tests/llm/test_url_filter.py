"""Site rules and the classifier of web addresses."""

from switchboard.llm.url_filter import judge, labelled_addresses

# Made-up addresses, none of them in the training table.
UNWANTED = ["http://grand-casino.example/en/1", "https://www.my-bets.example/fr/9?x=1", "https://pillshop.example/de/3",
            "https://m.adult-zone.example/en/4#top", "http://pornhouse.example/", "https://adsnetwork.example/en/50"]
WANTED = ["http://www.botany.example/en/1", "https://history-club.example/fr/9?x=1", "https://qwrtzh.example/de/3",
          "https://m.sailing.example/en/4#top", "http://blog.nurses.example/", "https://chemistry.example/en/50"]


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def judged(spark, urls, **options):
    return [tuple(r)[1:5] for r in judge(pages(spark, urls), **options).orderBy("page_id").collect()]


def test_unseen_addresses(spark):
    verdicts = [row[3] for row in judged(spark, UNWANTED + WANTED)]
    assert verdicts[:6].count("block") >= 5
    assert verdicts[6:] == ["allow"] * 6


def test_longest_rule_wins(spark):
    urls = ["http://A.Example.NET/en/1", "http://a.example.net/EN/1", "http://example.com/de/x?y", "http://badexample.com/de/",
            "http://x.org/fr/#a", "http://x.net", "http://x.net?a/b", "ftp://net/q://w/", "http://xnet/"]
    rules = [row[:3] for row in judged(spark, urls)]
    assert rules == [
        ("a.example.net", "/en/1", "example.net/en/"), ("a.example.net", "/EN/1", "net/"), ("example.com", "/de/x", "example.com/de/"),
        ("badexample.com", "/de/", None), ("x.org", "/fr/", "org/fr/"), ("x.net", "", None), ("x.net", "", None),
        ("net", "/q://w/", "net/"), ("xnet", "/", None)]
    assert [row[3] for row in judged(spark, urls)][:3] == ["allow", "block", "block"]


def test_odd_addresses(spark):
    rows = judged(spark, [None, "", "no scheme/net/", "://", "http://a\nb.net/\n", "http://x/" + "long/" * 20_000], rules=())
    assert [row[0] for row in rows] == ["", "", "", "", "a\nb.net", "x"]
    assert all(row[2] is None and row[3] in ("allow", "block") for row in rows)
    assert judge(pages(spark, [])).count() == 0


def test_clashing_columns_and_own_labels(spark):
    rows = pages(spark, ["http://www.library.example/en/1"] * 2).selectExpr("*", "'x' as host", "'y' as path", "1 as label", "2 as grams", "3 as score")
    labels = labelled_addresses(spark).selectExpr("url", "1 - unwanted as unwanted")
    assert [r["verdict"] for r in judge(rows, labelled=labels).collect()] == ["block"] * 2

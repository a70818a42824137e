"""Rules decide first; the classifier judges made-up hosts by their words."""

from devpulse.llm.url_filter import WordModel, judge_urls

RULED = [
    ("https://Example.COM/en/a?x", "example.com", "/en/a", "example.com/en/", "block"),
    ("http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("http://a.www.example.com/en/#/x", "a.www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    ("http://x.net/es/1", "x.net", "/es/1", "net/es/", "block"),
    ("http://x.com", "x.com", "", None, "allow"),
    ("http://a.org/x://b.net/fr/", "a.org", "/x://b.net/fr/", None, "allow"),
    ("no scheme", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_rules_and_method(spark):
    rows = [(i, r[0], "<p>green garden house news</p>", "x") for i, r in enumerate(RULED)]
    rows += [(100 + i, f"http://greenhouse{'news' * (i % 2)}.org/{i}", "<b>garden", "x") for i in range(80)]
    rows += [(200 + i, f"http://{h}.org/", None, "x") for i, h in enumerate(["casinogarden", "spamnews", "casinohouse", "casino-garden"] * 5)]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string, verdict string")).collect()}
    assert len(found) == len(rows)
    for i, (_, *want) in enumerate(RULED):
        assert list(found[i][1:5]) == want
    assert all(found[i].verdict == ("block" if i >= 200 else "allow") for i in found if i >= 100)
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_segmentation_is_the_likeliest(spark):
    model = WordModel.fit(spark.createDataFrame([("<p>the cat the catalog sat log</p>",)], "html string"), "html", ())
    assert model.split("thecatsat") == ["the", "cat", "sat"]
    assert model.split("thecatalog") == ["the", "catalog"]
    assert model.split("") == []

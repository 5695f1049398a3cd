"""Host rules and vocabulary of the address filter, on made-up addresses."""

from pyspark.sql import functions as F

from shoplens.llm import urls

RULES = {"net/", "example.net/en/", "example.com/de/"}

# url, host, path, rule, blocked by vocabulary
CASES = [
    (None, "", "", None, False),
    ("", "", "", None, False),
    ("no-scheme.net/en/", "", "", None, False),
    ("http://A.Example.NET/en/1?x=/de/#y", "a.example.net", "/en/1", "example.net/en/", False),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", False),
    ("http://badexample.com/de/", "badexample.com", "/de/", None, False),
    ("http://example.com/de/1://net/", "example.com", "/de/1://net/", "example.com/de/", False),
    ("http://host.net", "host.net", "", None, False),
    ("http://host.net?q=/", "host.net", "", None, False),
    ("http://xxx.org/", "xxx.org", "/", None, True),
    ("http://middlesex.org/essex", "middlesex.org", "/essex", None, False),
    ("http://free.org/free", "free.org", "/free", None, False),
    ("http://free.org/FREE-pills", "free.org", "/FREE-pills", None, True),
]


def test_parts_rules_and_vocabulary(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "url string").coalesce(1)
    url = F.col("url")
    df = df.select("url", urls.host(url).alias("host"), urls.path(url).alias("path"), urls.vocabulary_hits(url).alias("h"))
    rows = df.select(
        "url", "host", "path", urls.fitting_rule(F.col("host"), F.col("path"), RULES), urls.blocked_by_vocabulary(F.col("h"))
    ).collect()
    assert [tuple(r) for r in rows] == CASES

from pyspark.sql.functions import array, col

from panelrisk.frames import create_local_df
from panelrisk.llm.bloom_cascade import BloomCascade, with_membership_flag
from panelrisk.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tests.llm.made_up import uses_python_udf, with_conflicting_columns
from tests.support import assert_same_rows, get_final_plan

RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
)


def make_keys_df(spark, start, end, step=1):
    return spark.range(start, end, step).selectExpr(
        "concat('host', id, '.example') AS key"
    )


def test_cascade_is_compact_and_exact_on_known_keys(spark):
    keys_df = make_keys_df(spark, 0, 200_000)
    cascade = BloomCascade.build(
        keys_df.selectExpr("key", "key LIKE '%0.example' AS is_listed")
    )
    assert len(cascade.levels) >= 3
    assert sum(len(level.bitmap) for level in cascade.levels) < 2 * 20_000
    assert keys_df.filter(cascade.levels[0].accepts(col("key"))).count() > 20_000
    members_df = keys_df.filter(cascade.contains(col("key")))
    assert_same_rows(members_df, make_keys_df(spark, 0, 200_000, 10).collect())


def test_large_blocklist_is_split_across_cascades(spark, monkeypatch):
    def build_spy(df):
        cascades.append(original_build(df))
        return cascades[-1]

    cascades, original_build = [], BloomCascade.build
    monkeypatch.setattr(BloomCascade, "build", build_spy)
    flagged_df = with_membership_flag(
        make_keys_df(spark, 0, 2_000),
        array("key"),
        make_keys_df(spark, 0, 9_000, 2),
        400,
    )
    assert_same_rows(
        flagged_df.filter("listed").select("key"),
        make_keys_df(spark, 0, 2_000, 2).collect(),
    )
    sizes = [sum(len(level.bitmap) for level in cascade.levels) for cascade in cascades]
    assert len(sizes) > 1 and max(sizes) <= 400


def test_applies_rules_before_blocklist_on_edge_case_urls(spark):
    cases = [
        (
            "s://WWW.Example.com/en/a?/b",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "http://m.example.com/en/#top",
            "m.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://bad.example.com/EN/", "bad.example.com", "/EN/", "com/", ALLOW),
        ("http://bad.example.com?q=/", "bad.example.com", "", None, BLOCK),
        ("x://a.b.spam.example/?u=http://c.com/", "a.b.spam.example", "/", None, BLOCK),
        ("http://nospam.example/", "nospam.example", "/", None, ALLOW),
        ("http://ok.example/Bad", "ok.example", "/Bad", None, BLOCK),
        ("http://ok.example/bad", "ok.example", "/bad", None, ALLOW),
        ("http://É.example/a\nb", "É.example", "/a\nb", None, ALLOW),
        (
            f"://{'a.' * 50_000}spam.example",
            f"{'a.' * 50_000}spam.example",
            "",
            None,
            BLOCK,
        ),
        ("spam.example/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ] * 2
    blocklist = [
        "bad.example.com",
        "SPAM.example",
        "spam.example",
        "OK.example/Bad",
        "",
        None,
    ]
    urls_df = with_conflicting_columns(
        create_local_df(spark, [c[:1] for c in cases], "url string").repartition(2)
    )
    result_df = classify_urls(
        urls_df,
        with_conflicting_columns(create_local_df(spark, zip(blocklist), "key string")),
        RULES,
    )
    assert_same_rows(result_df.select("url", "host", "path", "rule", "verdict"), cases)
    assert set(urls_df.columns) < set(result_df.columns)
    assert "Join" not in get_final_plan(result_df) and not uses_python_udf(result_df)


def test_empty_tables(spark):
    urls_df = spark.sql("SELECT 'http://host1.example/' AS url")
    assert classify_urls(urls_df, make_keys_df(spark, 0, 0)).first().verdict == ALLOW
    assert not classify_urls(urls_df.limit(0), make_keys_df(spark, 0, 5)).collect()


def test_credentials_ports_and_trailing_dots_do_not_bypass_blocklist(spark):
    # These hosts and credentials are synthetic.
    expected = [
        ("https://bad.test:8080/a", "bad.test:8080", "block"),
        ("https://me:pw@www.Bad.test./", "me:pw@www.bad.test.", "block"),
        ("http://mixed.test.:80/page?q", "mixed.test.:80", "block"),
        ("http://dotted.test/", "dotted.test", "block"),
        ("http://mixed.test:80/other", "mixed.test:80", "allow"),
        ("https://bad.test@good.test/", "bad.test@good.test", "allow"),
        (None, "", "allow"),
    ]
    urls_df = create_local_df(spark, [row[:1] for row in expected], "url string")
    blocklist = ["bad.test", "mixed.test/page", "dotted.test.", ".", ":80"]
    result_df = classify_urls(
        urls_df, create_local_df(spark, zip(blocklist), "key string")
    )
    assert_same_rows(result_df.select("url", "host", "verdict"), expected)

import random

import pytest
from pyspark.sql.functions import col

from starsift.llm.bloom import MAX_CASCADE_BYTES, Cascade
from starsift.llm.queries import URL_RULES
from starsift.llm.url_filter import apply_url_rules
from tests.llm.support import documents
from tests.support import assert_same_rows, get_physical_plan, table

RULES_SCHEMA = "rule string, verdict string"
VERDICT_COLUMNS = ("url", "host", "path", "rule", "verdict")


def test_known_urls_get_expected_verdicts(spark):
    deep_path = "/en/" + "x/" * 100_000
    expected = [
        (
            "http://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("x://net/", "net", "/", "net/", "block"),
        ("x://net/", "net", "/", "net/", "block"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net?to=http://b.net/", "a.net", "", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://É.org/fr/\nx", "É.org", "/fr/\nx", "org/fr/", "allow"),
        (
            "https://w.example.com/de/#/en/",
            "w.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        (
            f"://example.net{deep_path}",
            "example.net",
            deep_path,
            "example.net/en/",
            "allow",
        ),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = documents(
        spark, [(row[0], "old") for row in expected], "url string, verdict string"
    )
    result = apply_url_rules(pages, table(spark, URL_RULES.items(), RULES_SCHEMA))
    assert set(result.columns) == {*pages.columns, *VERDICT_COLUMNS}
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Join", "Python", "Arrow")
    )
    assert_same_rows(result.select(*VERDICT_COLUMNS), expected)


@pytest.mark.parametrize(
    "max_bytes", [MAX_CASCADE_BYTES, 300], ids=["whole", "in parts"]
)
def test_large_rule_set_matches_brute_force(spark, max_bytes):
    rng = random.Random(2)

    def make_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "c", "d"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("xy/", k=4)))[: rng.randint(0, 5)]

    rules = [
        (*make_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    expected = []
    for host, path in (make_host_and_path() for _ in range(1500)):
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((f"s://{host}{path}", host, path, rule, verdict))
    invalid_rules = [(None, "allow"), ("/x", "allow"), ("a", None), ("b", "perhaps")]
    rules_df = table(
        spark,
        [(h + p, verdict) for h, p, verdict in rules] + invalid_rules,
        RULES_SCHEMA,
    )
    pages = table(spark, [row[:1] for row in expected], "url string")
    assert_same_rows(
        apply_url_rules(pages, rules_df, default="block", max_bytes=max_bytes), expected
    )


def test_paths_are_probed_only_for_candidate_hosts(spark, monkeypatch):
    universe_sizes, original_build = [], Cascade.build

    def spy_build(members, universe, *args):
        universe_sizes.append(universe.count())
        return original_build(members, universe, *args)

    monkeypatch.setattr(Cascade, "build", spy_build)
    rules = [
        (f"{'w.' * (n % 4)}site{n}.org/{'p' * (n // 10)}", "block") for n in range(2000)
    ]
    urls = [f"x://a.b.c.page{n}.org/{'p' * 200}" for n in range(3000)] + [
        f"x://{rules[777][0]}"
    ]
    result = apply_url_rules(
        table(spark, zip(urls), "url string"), table(spark, rules, RULES_SCHEMA)
    )
    assert_same_rows(
        result.filter("verdict = 'block'").select("rule", "verdict"), [rules[777]]
    )
    assert universe_sizes[0] < 0.03 * 2 * 800 * len(urls)


def test_cascade_corrects_first_level_false_positives(spark):
    universe = spark.range(30_000).select(col("id").alias("key"))
    is_member = col("key") % 37 == 0
    cascade = Cascade.build(universe.filter(is_member), universe, 30_000)
    assert len(cascade.levels) > 3
    assert (
        universe.filter(
            cascade.levels[0].might_contain(col("key")) != is_member
        ).count()
        > 100
    )
    assert universe.filter(cascade.contains(col("key")) != is_member).isEmpty()
    with pytest.raises(ValueError, match="more than 100 bytes"):
        Cascade.build(universe.filter(is_member), universe, 30_000, max_bytes=100)


def test_empty_tables(spark):
    rules = table(spark, URL_RULES.items(), RULES_SCHEMA)
    pages = table(spark, [("x://net/",)], "url string")
    assert apply_url_rules(pages.limit(0), rules).collect() == []
    assert_same_rows(
        apply_url_rules(pages, rules.limit(0)),
        [("x://net/", "net", "/", None, "allow")],
    )

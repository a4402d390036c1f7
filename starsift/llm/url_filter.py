"""Allow or block pages by host and path rules, using a Bloom filter cascade instead of a join.

Each page's domains are first checked against a plain Bloom filter of the rule hosts. Candidate keys
with paths are generated only on a hit, so most pages need just a few lookups regardless of the size
and variety of the rule list. The cascade is built over the candidate keys of all pages, so results
are exact despite false positives from the host filter.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    greatest,
    left,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
)

from starsift.llm.bloom import MAX_CASCADE_BYTES, BloomFilter, Cascade
from starsift.llm.corpus import write_scratch_table
from starsift.storage.scratch import release

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# At this false positive rate, the host filter fits in the headroom of the cascade's size budget.
_HOST_ERROR_RATE = 1 / 64


def split_url(url: Column) -> dict[str, Column]:
    """Extract ``host`` and ``path`` columns. Both are empty if the URL is null or has no ``://``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path extends from there to the next ``?`` or ``#``.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns to `pages` based on ``url``.

    `rules` has a ``rule`` column (a host with an optional path, such as ``example.org/shop/``) and
    a ``verdict`` column (allow or block). A rule matches its host and all subdomains when its path
    is a prefix of the page's path. The longest matching rule takes precedence, with ties broken by
    the longer host and then by block over allow. If no rule matches, ``rule`` is null and the
    verdict is `default`.

    Rules with no host or an invalid verdict are ignored. Duplicate rows get identical results, and
    existing columns with any of the four output names are overwritten. `pages` is read twice, so it
    must not change between reads.

    The cascade is sent to every task and is limited to `max_bytes`. A rule list that exceeds this
    is hash-partitioned, with a separate cascade and pass over the pages for each partition.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW} or {BLOCK}, not {default}")
    valid_rules = rules.select("rule", "verdict").filter(
        col("verdict").isin(ALLOW, BLOCK)
    )
    valid_rules = valid_rules.withColumns(split_url(concat(lit("://"), "rule"))).filter(
        "host != ''"
    )
    host_depths, path_lengths, n_rules = valid_rules.agg(
        collect_set(size(split("host", r"\."))),
        collect_set(F.length("path")),
        count("*"),
    ).first()

    keyed_rules = valid_rules.withColumn(
        "key", _key(col("verdict"), col("host"), col("path"))
    )
    universe_size = 2 * len(path_lengths) * pages.count()
    n_partitions = Cascade.parts_for(n_rules, universe_size, max_bytes)

    def apply_rule_partition(df: DataFrame, partition: int) -> DataFrame:
        def is_in_partition(key: Column) -> Column:
            return pmod(F.hash(key), n_partitions) == partition

        partition_rules = keyed_rules.filter(is_in_partition(col("key")))
        rules_per_partition = n_rules // n_partitions + 1
        host_filter = BloomFilter.build(
            partition_rules.selectExpr("host AS key"),
            rules_per_partition,
            _HOST_ERROR_RATE,
            seed=-1,
        )
        candidate_keys = F.filter(
            _candidate_rule_keys(host_filter, host_depths, path_lengths),
            is_in_partition,
        )
        universe = df.select(explode(candidate_keys).alias("key"))
        cascade = Cascade.build(
            partition_rules, universe, universe_size // n_partitions, max_bytes
        )
        matches = transform(
            F.filter(candidate_keys, lambda key: cascade.contains(key)),
            _rule_precedence_struct,
        )
        return df.withColumn("rule", greatest("rule", array_max(matches)))

    df = pages.withColumns(split_url(col("url")) | {"rule": lit(None)})
    for partition in range(1, n_partitions):
        previous_df, df = df, write_scratch_table(apply_rule_partition(df, partition))
        release(previous_df)
    return apply_rule_partition(df, 0).withColumns(
        {"rule": col("rule.rule"), "verdict": coalesce("rule.verdict", lit(default))}
    )


def _key(verdict: Column, host: Column, path: Column) -> Column:
    return concat(verdict, lit(" "), host, path)


def _candidate_rule_keys(
    host_filter: BloomFilter, host_depths: list[int], path_lengths: list[int]
) -> Column:
    """Return the keys of all rules that would match a page and might be in the rule list.

    `host_depths` and `path_lengths` are the distinct host label counts and path lengths in the list.
    """

    def int_array(values: list[int]) -> Column:
        return expr(f"array({', '.join(map(str, sorted(values)))})").cast("array<int>")

    def host_suffix(depth: Column) -> Column:
        return call_function("substring_index", col("host"), lit("."), -depth)

    def keys_for_domain(domain: Column) -> Column:
        def keys_for_prefix(length: Column) -> Column:
            prefix = left(col("path"), length)
            return array(
                *(_key(lit(verdict), domain, prefix) for verdict in (ALLOW, BLOCK))
            )

        prefix_lengths = F.filter(
            int_array(path_lengths), lambda length: length <= octet_length("path")
        )
        return flatten(transform(prefix_lengths, keys_for_prefix))

    domains = array_distinct(transform(int_array(host_depths), host_suffix))
    return flatten(
        transform(
            F.filter(domains, lambda d: host_filter.might_contain(d)), keys_for_domain
        )
    )


def _rule_precedence_struct(key: Column) -> Column:
    """Parse a key into a struct of its rule and verdict that sorts by precedence."""
    parts = split(key, " ", 2)
    verdict, rule = parts[0], parts[1]
    return struct(
        F.length(rule).alias("length"),
        F.length(substring_index(rule, "/", 1)).alias("host_length"),
        verdict.alias("verdict"),
        rule.alias("rule"),
    )

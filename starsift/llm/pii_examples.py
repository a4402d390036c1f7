"""Generate annotated sentences with synthetic PII and hard negatives, to train without real data.

The examples cover common formats and context keywords. Add annotated texts from your own corpus to
cover domain-specific cases.
"""

from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    expr,
    inline,
    lit,
    pmod,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from starsift.llm.matching import bind_once
from starsift.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    AMBIGUOUS_GENERATORS,
    passes_luhn,
)

NUM_EXAMPLES = 12_000

# Each format placeholder becomes a random character from its alphabet; ? is a Luhn check digit.
_ALPHABETS = {
    "#": digits,
    "%": digits + "abcdef",
    "&": digits + "ABCDEF",
    "~": ascii_lowercase,
    "^": ascii_uppercase,
    "*": ascii_letters + digits,
}


@dataclass(frozen=True)
class _ValueTemplate:
    """A template for synthetic values in the pipe-separated formats given by `shapes`.

    `cued` is the percentage of values preceded by one of the `CONTEXT_KEYWORDS` for `topic`. Values
    are labelled as PII if the topic is a PII kind.
    """

    topic: str
    cued: int
    shapes: str


_DIGEST_FORMATS = "|".join(
    placeholder * length for placeholder in "%&" for length in (32, 40, 64)
)
_VALUE_TEMPLATES = (
    _ValueTemplate(
        "mailbox", 40, "~~~~.~~~~~@~~~~~~.com|~~~~##@~~~~#.~~~~~.org|~~é~~@~~ü~~.de"
    ),
    _ValueTemplate(
        "mailbox",
        40,
        "~~~~~ [at] ~~~~~~ [dot] com|~~~.~~~~(at)~~~~~.net|~~~~~ @ ~~~~~.fr",
    ),
    _ValueTemplate("trade", 30, "## @ #.##|~~~~~ @ ##.##|~~~~~~@#.##.#"),
    _ValueTemplate(
        "device", 50, "2001:db8:%%%%::%%%%:%%%|2%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%"
    ),
    _ValueTemplate("device", 50, "%#:%%:%%:%%:%%:%%|&#:&&:&&:&&:&&:&&|fe80::%%%%:%%%%"),
    _ValueTemplate("calendar", 40, "1#:3#:4#|#:2#:0#|0#:1#:2#:##|#:#:#"),
    _ValueTemplate(
        "account", 50, "4##############?|5### #### #### ###?|4###.####.####.###?"
    ),
    _ValueTemplate(
        "account", 50, "3### ###### ####?|################|####-####-####-####"
    ),
    _ValueTemplate("account", 50, "DE## #### #### #### #### ##|GB##^^^^##############"),
    _ValueTemplate("account", 100, "########|##########|############"),
    _ValueTemplate(
        "trade", 100, "################|#### #### #### ####|###-###-####|###-##-####"
    ),
    _ValueTemplate(
        "trade", 50, "########|#########|##########|############|978##########"
    ),
    _ValueTemplate(
        "trade",
        50,
        "## ### ###|###.###.###|^^##^^^^####|0.#########|##.################",
    ),
    _ValueTemplate(
        "technical", 40, "1#########|1############|20############|1##################"
    ),
    _ValueTemplate(
        "telephone", 50, "(###) ###-####|###-###-####|###.###.####|+1 (###) ###-####"
    ),
    _ValueTemplate(
        "telephone", 50, "0## #### ####|0###/#######|0# ## ## ## ##|+## ### ### ####"
    ),
    _ValueTemplate("telephone", 100, "##########|0##########|### ### ###"),
    _ValueTemplate("national_id", 60, "###-##-####|########^|^^######A"),
    _ValueTemplate("national_id", 100, "#########|### ## ####"),
    _ValueTemplate("birth_date", 100, "1#/0#/19##|2#.0#.19##|19##-0#-1#|#/#/200#"),
    _ValueTemplate("calendar", 40, "1#/0#/20##|2#.0#.19##|20##-0#-1#|#/#/200#"),
    _ValueTemplate("secret", 100, _DIGEST_FORMATS),
    _ValueTemplate(
        "secret", 60, f"~~_#{'*' * 24}|{'*' * 39}#|^^^^{'^#' * 8}|#{'*' * 21}=="
    ),
    _ValueTemplate("technical", 60, _DIGEST_FORMATS),
    _ValueTemplate(
        "technical",
        30,
        "~~~~~-~~~~~~-20##-~~~~|~~~/~~~~~#/~~~~~_~~~|~~~~_~~~~~~_v#_~~~",
    ),
    _ValueTemplate(
        "technical", 40, "%%%%%%%#-%%%%-4%%%-%%%%-%%%%%%%%%%%%|^~~~~~^~~~~~^~~~##"
    ),
)
# Text inserted between a keyword and its value, after the value, and around both.
_KEYWORD_SEPARATORS = (
    " ",
    " ",
    ": ",
    ":",
    "=",
    ' = "',
    ' is "',
    " is ",
    " no. ",
    " number ",
    " me on ",
    ":\n",
)
_VALUE_TERMINATORS = (" ", " ", ". ", ", ", '" ', ")\n", "! ")
_FILLER_WORDS = "the of and to with please see from our new was der und mit les pour una con".split()


def generate_synthetic_examples(
    spark: SparkSession, n: int = NUM_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate `n` rows of ``text`` and its PII ``spans``, deterministically for a given `seed`."""

    def random_int(salt: str, upper_bound: Column | int, *extra_keys: Column) -> Column:
        return pmod(
            xxhash64(lit(seed), lit(salt), "id", *extra_keys), upper_bound
        ).cast("int")

    def random_choice(salt: str, options) -> Column:
        return array(*map(lit, options))[random_int(salt, len(options))]

    def fill_placeholder(char: Column, position: Column) -> Column:
        alphabet = create_map(
            *(lit(part) for pair in _ALPHABETS.items() for part in pair)
        )[char]
        return coalesce(
            substring(
                alphabet, random_int("mark", F.length(alphabet), position) + 1, 1
            ),
            char,
        )

    def with_check_digit(value: Column) -> Column:
        candidates = transform(
            lit(list(digits)), lambda digit: replace(value, lit("?"), digit)
        )
        return when(
            value.contains("?"), F.filter(candidates, passes_luhn)[0]
        ).otherwise(value)

    def random_filler(salt: str) -> Column:
        return concat_ws(
            " ", *(random_choice(f"{salt} {i}", _FILLER_WORDS) for i in range(4))
        )

    templates = [
        struct(
            lit(template.topic).alias("topic"),
            split(lit(CONTEXT_KEYWORDS[template.topic]), " ").alias("cues"),
            lit(template.cued).alias("cued"),
            split(lit(template.shapes), r"\|").alias("shapes"),
        )
        for template in _VALUE_TEMPLATES
    ]
    value_format, keyword = (
        col(name)[random_int(name, size(name))] for name in ("shapes", "cues")
    )
    # Add an unrelated keyword further from the value so the model learns that distance matters.
    distractor = when(
        random_int("strays", 5) == 0,
        random_choice("stray", " ".join(CONTEXT_KEYWORDS.values()).split()),
    )
    preceding_word = when(random_int("cued", 100) < col("cued"), keyword).otherwise(
        random_choice("lead", _FILLER_WORDS)
    )
    value = bind_once(
        array_join(transform(split(value_format, ""), fill_placeholder), ""),
        with_check_digit,
    )
    prefix = concat(
        concat_ws(" ", distractor, random_filler("head"), preceding_word),
        random_choice("link", _KEYWORD_SEPARATORS),
    )
    suffix = concat(random_choice("closing", _VALUE_TERMINATORS), random_filler("tail"))
    span = expr(
        "struct(topic AS kind, length(head) AS start, length(head || value) AS end)"
    )
    is_pii = col("topic").isin([generator.kind for generator in AMBIGUOUS_GENERATORS])
    return (
        spark.range(n)
        .select("id", inline(array(random_choice("form", templates))))
        .withColumns({"head": prefix, "value": value})
        .select(
            concat("head", "value", suffix).alias("text"),
            when(is_pii, array(span)).otherwise(array()).alias("spans"),
        )
    )

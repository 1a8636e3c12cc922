"""Generate synthetic sentences with labeled PII, to train a detector when no annotated text is available.

All values are pseudorandom. In a template, ``#`` is a digit, ``%`` a digit from 2 to 9, ``^`` an uppercase letter,
``~`` a lowercase letter, ``&`` a hex digit, ``*`` any letter or digit, and a trailing ``?`` the Luhn check digit.
"""

import json
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    length,
    lit,
    pmod,
    size,
    split,
    substring,
    transform,
    try_element_at,
    xxhash64,
)

from tallymill.llm.pii_candidates import luhn_remainder_sql

_ALPHABETS = {
    "#": string.digits,
    "%": string.digits[2:],
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "&": string.hexdigits[:16],
    "*": string.ascii_letters + string.digits,
}
_PREFIX_TEMPLATES = [
    "",
    "~~~ ~~~~~ ",
    "^~~~~ ~~ ~~~~~~, ",
    "~~~~~ ~~~. ",
    "~~~~~~~.\n",
    "^~~ ~~~~ ~~~~~~~ ~~ ",
]
_SUFFIX_TEMPLATES = [
    "",
    ".",
    ", ~~~ ~~~~~.",
    " ~~~~ ~~ ~~~~~~",
    ". ^~~~ ~~~",
    "\n^~~~~~ ~~",
]

# Each entry is (PII kind or None for hard negatives, value templates, context phrases).
_TEMPLATE_GROUPS = [
    (
        "email",
        [
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~.~~~~(at)~~~~~(dot)org",
            "~~~~ at ~~~~~ dot net",
            "~~~~[at]~~~~~~.de",
        ],
        ["{}", "mail {}", "Contact: {}"],
    ),
    (
        "email",
        ["~~~~~ at ~~~~~~.com", "~~~~## @ ~~~~~.org"],
        ["e-mail {}", "write to {}", "Contact: {}"],
    ),
    (
        "ip",
        [
            "2001:&&&:&&&&:&&&&:&&&&:&&&:&&&&:&&&&",
            "fe80::&&&&:&&&&:&&&&",
            "2a0&:&&&&::&",
        ],
        ["{}", "from {}"],
    ),
    (
        "card",
        [
            "3#############?",
            "3### ###### ####?",
            "4###.####.####.###?",
            "4###########?",
            "5### #### #### ###?",
        ],
        ["{}", "card {}", "Visa: {}", "carte {} ##/##", "{} ###"],
    ),
    (
        "card",
        ["################", "#### #### #### ####", "####-####-####-####"],
        ["{}", "{}", "card number {}"],
    ),
    (
        "phone",
        [
            "(%##) ###-####",
            "%##-###-####",
            "%##.###.####",
            "0# ## ## ## ##",
            "0%# #### ####",
            "0%## #######",
        ],
        ["{}", "{}", "call {}", "Tel. {}", "Phone: {}", "Telefon {}"],
    ),
    (
        "phone",
        ["%#########", "%##-####", "%## ### ###", "0%#/#######"],
        ["call me on {}", "fax {}", "teléfono: {}"],
    ),
    (
        "national_id",
        ["###-##-####", "### ## ####"],
        ["{}", "SSN {}", "social security number: {}"],
    ),
    ("national_id", ["#########"], ["SSN: {}", "passport {}"]),
    (
        "iban",
        [
            "DE## #### #### #### #### ##",
            "GB##^^^^##############",
            "FR## #### #### #### #### #### ###",
            "ES" + "#" * 22,
        ],
        ["{}", "IBAN {}", "account: {}"],
    ),
    (
        "secret",
        [
            "AKIA^^^^%^^^^^^%^^^^",
            "AKIA" + "^" * 16,
            "ghp_" + "*" * 36,
            "sk-" + "*" * 32,
            "AIza" + "*" * 35,
        ],
        ["{}", "{}", "key {}", 'token = "{}"'],
    ),
    (
        "secret",
        ["&" * 40, "&" * 32, "&" * 20, "*" * 24, "*" * 10, "^~~~~~##!", "~~~~~~#"],
        [
            "password={} ",
            "Password: {} ",
            'token = "{}"',
            "api_key: '{}'",
            "SECRET={}\n",
            "pwd = {};",
        ],
    ),
    (
        None,
        ["~~~~ at ~~~~~~.com", "^~~~~~ at ~~~.~~~~~.org", "~~~ at ~~~~.^~~~"],
        ["{}", "we {}"],
    ),
    (
        None,
        ["20##-0%-1#", "1#.0%.19##", "0%/1#/20##", "19##-20##", "20##-1#-2# 1#:##"],
        ["{}", "date: {}", "on {}"],
    ),
    (None, ["1#:##:##", "#:##:##", "~~~::add", "1:#:#"], ["{}", "time {}", "at {}"]),
    (
        None,
        ["%.%##.%##.###", "1#.#.#####.####", "#.##.###"],
        ["{}", "version {}", "build: {}"],
    ),
    (
        None,
        ["% ### ###", "%## ### ###", "%######.##", "#.########"],
        ["{} €", "total {}", "{} people", "price: {}"],
    ),
    (
        None,
        [
            "%######",
            "%########",
            "1#########",
            "1############",
            "%.##############",
            "## ## ## ###",
        ],
        ["{}"],
    ),
    (None, ["978-#-###-#####-#", "978##########", "#-###-#####-#"], ["{}", "ISBN {}"]),
    (
        None,
        [
            "################",
            "#### #### #### ####",
            "%##-###-####",
            "###-##-####",
            "%#########",
            "^^############",
        ],
        [
            "order {}",
            "Invoice: {}",
            "tracking number {}",
            "serial {}",
            "part {}",
            "Rechnung {}",
        ],
    ),
    (
        None,
        ["&" * 40, "&" * 32, "&" * 64, "&&&&&&&&-&&&&-4&&&-a&&&-" + "&" * 12],
        ["{}", "commit {}", "checksum: {}"],
    ),
    (
        None,
        [
            "^" * 16,
            "^" * 20,
            "^" * 26,
            "~~~^~~~~~^~~~~~^~~~",
            "~~~~/~~~~~~/~~~#/~~~",
            "^^^_^^^^^^_^^^^^^",
        ],
        ["{}"],
    ),
    (
        None,
        ["^~~~~~~", "~~~~~~~~~~", "######", "~~~~_~~~~"],
        ["name={}", "Note: {}", 'mode = "{}"', "https://{}.org"],
    ),
    (
        None,
        ["~~~~~~~~.", "~~.~~~~~~~(~~~)", "<~~~~~~~~>", "$^^^^^^^^"],
        ["password: {}", "token = {}", "key={}"],
    ),
]


def generate_synthetic_examples(spark: SparkSession, num_rows: int = 6000) -> DataFrame:
    """Generate ``num_rows`` deterministic rows of ``text`` and the ``spans`` (kind, start, end) of its PII."""
    template_groups = [
        {"kind": kind, "masks": templates, "phrases": phrases}
        for kind, templates, phrases in _TEMPLATE_GROUPS
    ]
    template_group = _choose_by_hash(
        _typed_literal(
            template_groups,
            "array<struct<kind: string, masks: array<string>, phrases: array<string>>>",
        ),
        0,
    )
    phrase = split(_choose_by_hash(col("family.phrases"), 1), r"\{\}")
    parts = (
        spark.range(num_rows)
        .withColumn("family", template_group)
        .select(
            "family.kind",
            _fill_template(
                concat(_choose_by_hash(lit(_PREFIX_TEMPLATES), 2), phrase[0]), 3
            ).alias("before"),
            _fill_template(_choose_by_hash(col("family.masks"), 4), 5).alias("value"),
            _fill_template(
                concat(phrase[1], _choose_by_hash(lit(_SUFFIX_TEMPLATES), 6)), 7
            ).alias("after"),
        )
    )
    check_digit = f"""string((10 - {luhn_remainder_sql("value || '0'")}) % 10)"""
    span = "named_struct('kind', kind, 'start', length(before), 'end', length(before || value))"
    return parts.withColumn(
        "value", expr(f"replace(value, '?', {check_digit})")
    ).selectExpr(
        "before || value || after AS text",
        f"if(kind IS NULL, array(), array({span})) AS spans",
    )


def _typed_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _choose_by_hash(options: Column, seed: int) -> Column:
    return get(options, pmod(xxhash64("id", lit(seed)), size(options)).cast("int"))


def _fill_template(template: Column, seed: int) -> Column:
    def fill_placeholder(character: Column, position: Column) -> Column:
        alphabet = try_element_at(
            _typed_literal(_ALPHABETS, "map<string, string>"), character
        )
        char_index = pmod(xxhash64("id", lit(seed), position), length(alphabet))
        return coalesce(substring(alphabet, char_index + 1, 1), character)

    return array_join(transform(split(template, ""), fill_placeholder), "")

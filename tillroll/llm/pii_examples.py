"""Synthetic labelled sentences for training the default PII model without real personal data.

Values are generated pseudo-randomly from templates, where `#` is a digit, `!` a digit from 2 to 9, `?` a run of
letters, `~` a hexadecimal digit, `=` a Luhn check digit and `^^` the IBAN check digits.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    UNITS,
    iban_remainder,
    luhn_remainder,
)

# Templates labelled as PII regardless of context.
_UNAMBIGUOUS_PII_TEMPLATES = {
    "email": (
        *("?@?.io", "?.?@?.com", "?-?@?.fr", "?ü?@?.de", "?.##@?#.?.org", "? @ ?.net"),
        *("?[at]?[dot]com", "?.? [at] ? [dot] edu", "? (at) ?.org", "? at ? dot com"),
    ),
    "ip": (
        "2~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
        "2~~~:~~~::~~~~:~~~",
        "fe80::~~~~:~~~~:~~~~:~~~~",
    ),
    "card": (
        *(
            "4##############=",
            "5##############=",
            "5### #### #### ###=",
            "4###-####-####-###=",
        ),
        *("37## ###### ####=", "!###.####.####.###="),
    ),
    "phone": (
        *(
            "+1 (###) ###-####",
            "(!##) ###-####",
            "1-8##-###-####",
            "+44 ## #### ####",
            "+49 ### #######",
        ),
        *("+33 # ## ## ## ##", "+!##########", "0! ## ## ## ##", "(0!#) ########"),
    ),
    "iban": (
        "DE^^##################",
        "FR^^ #### #### #### #### #### ###",
        "ES^^ #### #### #### #### ####",
    ),
}
# Templates labelled as PII unless preceded by a non-PII keyword.
_LIKELY_PII_TEMPLATES = {
    "card": ("4### #### #### ####", "5###-####-####-####"),
    "phone": ("!##-###-####", "!##.###.####", "0!## #######", "0!#/#######"),
    "ssn": ("###-##-####",),
}
# Templates labelled as PII only when preceded by a keyword for their kind.
_POSSIBLE_PII_TEMPLATES = {
    "card": ("################", "###############"),
    "phone": ("##########", "###-####", "### ### ###", "### ### ####"),
    "ssn": ("#########", "### ## ####"),
    "birthdate": ("1#.0!.19##", "0!/2#/19##", "19##-0!-1#", "200#-0!-2#", "!/!/20##"),
}
# Hard negatives: templates that only resemble PII.
_NON_PII_TEMPLATES = (
    *(
        "?@#x.png",
        "?@#.##.#",
        "?@?",
        "?-?@?",
        "? @ ?",
        "1#:!#:!#",
        "~~:~~:~~:~~:~~:~~",
        "?::~~~#",
    ),
    *(
        "978-#-###-#####-#",
        "978##########",
        "17###########",
        "19##-20##",
        "#.########",
        "##.###.###",
        "# ### ###",
    ),
    *(
        "$#######",
        "~~~a##########b~~~",
        "~~f#########c~~~~~",
        "?/##########/?",
        "#.##.####.###",
        "## ## ## ##",
    ),
    *(
        "XY##################",
        "20##-0!-1# 1#:!#",
        "?_#########",
        "~~e################d~",
        "#######",
        "########",
    ),
)
_FILLER = (
    "",
    "the",
    "and then",
    "see",
    "with",
    "as noted",
    "und",
    "für die",
    "et pour",
    "con el",
    "It is.",
    "in 20##",
)
_KEYWORD_SEPARATORS = (" ", ": ", " is ", " number ", " no. ", "=", " me on ", ":\n")
_ENDINGS = (
    "",
    ".",
    ", and",
    " ",
    " for more",
    "\n",
    ") ",
    "!",
    " und",
    " et la",
    ". The",
)


def generate_synthetic_examples(spark: SparkSession, n_rows: int) -> DataFrame:
    """Deterministically generate `n_rows` rows of `text` with labelled PII `spans`."""
    template_specs = [
        (kind, template, certainty)
        for certainty, templates_by_kind in enumerate(
            (
                _POSSIBLE_PII_TEMPLATES,
                _LIKELY_PII_TEMPLATES,
                _UNAMBIGUOUS_PII_TEMPLATES,
            ),
            start=1,
        )
        for kind, templates in templates_by_kind.items()
        for template in templates
    ] + [("phone", template, 0) for template in _NON_PII_TEMPLATES]
    kind_col, template_col, certainty_col = (
        _deterministic_choice(choices, "layout") for choices in zip(*template_specs)
    )
    # The penalty is 0 after a keyword for the PII kind, 1 with no keyword and 2 after a non-PII keyword.
    context_penalty = F.when(
        certainty_col == 0, _deterministic_choice((1, 1, 2), "doubt")
    ).otherwise(_deterministic_choice((0, 1, 2), "doubt"))
    sample_df = spark.range(n_rows).select(
        "id",
        kind_col.alias("kind"),
        _fill_template(template_col).alias("draft"),
        context_penalty.alias("doubt"),
        (certainty_col > context_penalty).alias("personal"),
    )

    raw_value = F.col("draft")
    card_check_digit = (
        (10 - luhn_remainder(F.translate(raw_value, "=", "0"))) % 10
    ).cast("string")
    iban_check_digits = F.format_string(
        "%02d", 98 - iban_remainder(F.translate(raw_value, "^", "0"))
    )
    value = F.replace(
        F.replace(raw_value, F.lit("="), card_check_digit),
        F.lit("^^"),
        iban_check_digits,
    )
    pii_keyword = F.coalesce(
        *(
            F.when(F.col("kind") == kind, _deterministic_choice(keywords, "cue"))
            for kind, keywords in CONTEXT_KEYWORDS.items()
        )
    )
    keyword = F.when(F.col("doubt") == 0, pii_keyword).when(
        F.col("doubt") == 2, _deterministic_choice(NON_PII_KEYWORDS, "cue")
    )
    keyword_phrase = F.coalesce(
        F.concat(keyword, _deterministic_choice(_KEYWORD_SEPARATORS, "link")), F.lit("")
    )
    prefix = F.concat(
        _fill_template(_deterministic_choice(_FILLER, "filler")),
        _deterministic_choice((", ", "\n", " ("), "gap"),
        keyword_phrase,
    )
    parts_df = sample_df.select(
        "id", "kind", "personal", prefix.alias("lead"), value.alias("value")
    )

    unit = F.when(
        ~F.col("personal") & (_deterministic_index(4, "measured") == 0),
        F.concat(F.lit(" "), _deterministic_choice(UNITS, "unit")),
    )
    start = F.length("lead")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return parts_df.select(
        F.concat(
            "lead", "value", F.coalesce(unit, _deterministic_choice(_ENDINGS, "ending"))
        ).alias("text"),
        F.when(F.col("personal"), F.array(span)).otherwise(F.array()).alias("spans"),
    )


def _deterministic_index(n_choices: int, salt: str, *extra_cols: Column) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(salt), *extra_cols), F.lit(n_choices)).cast(
        "int"
    )


def _deterministic_choice(choices: Sequence, salt: str) -> Column:
    return F.lit(list(choices))[_deterministic_index(len(choices), salt)]


def _fill_template(template: Column) -> Column:
    alphabets = {
        "#": "0123456789",
        "!": "23456789",
        "?": "abcdefghijklmnopqrstuvwxyz",
        "~": "0123456789abcdef",
    }

    def fill_placeholder(char: Column, index: Column) -> Column:
        length = F.when(
            char == "?", _deterministic_index(8, "length", index) + 2
        ).otherwise(1)

        def sample_substring(alphabet: str) -> Column:
            return F.lit(alphabet).substr(
                _deterministic_index(len(alphabet), "symbol", index) + 1, length
            )

        return F.coalesce(
            *(
                F.when(char == placeholder, sample_substring(alphabet))
                for placeholder, alphabet in alphabets.items()
            ),
            char
        )

    return F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")

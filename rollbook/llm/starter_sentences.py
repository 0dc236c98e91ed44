"""Synthetic PII-labelled text, used as training data when no hand-labelled text is available.

No real personal data is included. Values are generated at random in common formats and embedded in
short context phrases, surrounded by filler text and hard negatives that resemble PII.
"""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Each entry is (entity type, value formats, context phrases); {} in a phrase stands for the value.
# Format placeholders: # digit, ^ uppercase letter, % hex digit, ~ letter or digit, <w> word,
# <W> capitalised word.
_ENTITY_TEMPLATES = [
    (
        "name",
        ["<W> <W>", "<W> <W>", "<W> ^. <W>", "<W> <W>-<W>"],
        [
            "Mr. {}",
            "Mrs. {}",
            "Ms. {}",
            "Dr. {}",
            "Prof. {}",
            "Dear {},",
            "my name is {}",
        ]
        + [
            "Name: {}",
            "signed by {}.",
            "contact {} at",
            "Regards, {}",
            "Herr {}",
            "Madame {}",
        ],
    ),
    (
        "address",
        [
            f"{'#' * digits} <W> {suffix}"
            for digits in (2, 3, 4)
            for suffix in ("Street", "Road", "Avenue")
        ]
        + ["## <W> Lane", "### <W> Drive", "### <W> St", "#### <W> Ave, <W>, ^^ #####"],
        ["{}", "{}.", "lives at {}", "Address: {}", "ship to {},"],
    ),
    (
        "phone",
        ["(###) ###-####", "###-###-####", "###.###.####"],
        ["{}", "{}.", "call {}", "Phone: {}", "tel. {},"],
    ),
    (
        "phone",
        ["0## #### ####", "###-####", "0#### ######"],
        ["call {}", "Phone: {}", "tel. {}"],
    ),
    (
        "email",
        ["<w> [at] <w> [dot] com", "<w>(at)<w>.org", "<w>.<w> (at) <w> (dot) net"],
        ["{}", "write to {}", "email {}."],
    ),
    ("identifier", ["###-##-####"], ["{}", "SSN {}", "social security number {}."]),
    ("identifier", ["^########", "^^#######"], ["passport {}", "passport number {}."]),
    (
        "account",
        ["^^" + "#" * 20, "^^## #### #### #### #### ##"],
        ["{}", "IBAN {}", "account {}."],
    ),
    (
        "birth_date",
        ["##/##/19##", "19##-##-##", "##.##.19##", "## <W> 19##"],
        ["born {}", "born on {}.", "DOB: {}", "date of birth {}"],
    ),
    (
        "secret",
        ["%" * 32, "%" * 40, "~" * 12, "~" * 24, "<w>_" + "~" * 30],
        [
            'token = "{}"',
            "password: {}",
            "password is {}.",
            'api_key = "{}"',
            "Bearer {}",
        ],
    ),
]
_HARD_NEGATIVES = [
    *(
        "#",
        "##",
        "###",
        "####",
        "in 19##",
        "#" * 9,
        "#" * 16,
        "#.##",
        "$##.##",
        "##,###",
        "##:##",
    ),
    *(
        "on ##/##/20##",
        "20##-##-##",
        "## <W> 20##",
        "version #.#.##",
        "pages ###-###",
        "19##-20##",
    ),
    *(
        "###.###.###.###",
        "#### #### #### ####",
        "####-####-####-####",
        "+# ###",
        "ISBN ###-#-####",
    ),
    *(
        "<W> <W>",
        "<W> <W> <W> <W> <W> <W>",
        "the <W> <W> License, Version #.#.",
        "^^^^!! ^^!!",
    ),
    *(
        "Copyright (c) 20## <W> <W>.",
        "<W> Street",
        "commit " + "%" * 40,
        "<w> | <W> | <w> |",
    ),
    *("https://<w>.org/<w>/####", '<w> = "<w>"', "^^^^-<W>-<W>: ^^^", "## <W> <w>"),
    *("^. <W>", "^. <W> <w>", "^ ^ ^ ^", "<W>. ^. <W>.", "<W> <W> <W>. <W>. <W>, <W>,"),
    *(
        "the name of",
        "a password is",
        "call the",
        "dear to",
        "in contact with",
        "born in the",
    ),
]
# Common English, French, German and Spanish words, mixed into the filler text so that the model
# does not learn any one of them as a PII signal on its own.
_COMMON_WORDS = (
    "the of and to in a is that for it with as was on be by at this from or an are my "
    "de la le les et un une des que der die das und den mit ist el los en por"
).split()


def generate_synthetic_sentences(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` lines, each with its ``text`` and labelled PII ``spans``."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_line(rng) for _ in range(count)])
    )


def _generate_line(rng: random.Random) -> dict:
    entity_type, formats, phrases = rng.choice(
        _ENTITY_TEMPLATES + _ENTITY_TEMPLATES[:1]
    )
    if rng.random() < 0.35:
        return {"text": f"{_generate_prose(rng)} {_generate_prose(rng)}", "spans": []}
    prefix, suffix = rng.choice(phrases).split("{}")
    left_context = f"{_generate_prose(rng)} {prefix}"
    value = _fill_template(rng.choice(formats), rng)
    span = {
        "kind": entity_type,
        "start": len(left_context),
        "end": len(left_context) + len(value),
    }
    return {
        "text": f"{left_context}{value}{suffix} {_generate_prose(rng)}",
        "spans": [span],
    }


def _generate_prose(rng: random.Random) -> str:
    words = []
    for _ in range(rng.randint(0, 10)):
        if rng.random() < 0.1:
            words.append(_fill_template(rng.choice(_HARD_NEGATIVES), rng))
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.35 else _generate_word(rng)
        is_sentence_start = words[-1].endswith(".") if words else rng.random() < 0.5
        word = word.capitalize() if is_sentence_start or rng.random() < 0.04 else word
        words.append(word + rng.choices(["", ",", "."], [8, 1, 2])[0])
        if rng.random() < 0.01:
            words += [word.capitalize() + rng.choice(["", ",", "."])] * rng.randint(
                2, 20
            )
    # Random uppercasing and punctuation teach the model that unseen token shapes are usually noise.
    noise = "".join(rng.choices(string.punctuation, k=rng.randint(1, 3)))
    text = rng.choices([" ", f"{noise} ", f" {noise} "], [12, 2, 1])[0].join(words)
    return text.upper() if rng.random() < 0.08 else text


def _generate_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=round(2 * 9 ** rng.random())))


def _fill_template(template: str, rng: random.Random) -> str:
    alphabets = {
        "#": string.digits,
        "^": string.ascii_uppercase,
        "%": "0123456789abcdef",
        "~": string.ascii_letters + string.digits,
    }

    def fill_placeholder(match: re.Match) -> str:
        if match[0] in alphabets:
            return rng.choice(alphabets[match[0]])
        return (
            _generate_word(rng).capitalize()
            if match[0] == "<W>"
            else _generate_word(rng)
        )

    return re.sub(r"<[wW]>|[#^%~]", fill_placeholder, template)

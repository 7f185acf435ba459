"""Generate a small labelled training set for the PII tagger. All names and numbers are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm.spans import SPANS_TYPE

NUM_EXAMPLES = 2000

# Template placeholders: # is a digit, % a number below 256, ~ a word, ^ a capitalised word, ? an uppercase letter and
# * any punctuation mark. Templates are separated by |.
_PII_TEMPLATES = {
    "email": "~@~.com|~.~@~.org|~##@~.~.net|~.##@~#.~.com|^.^@~.de|~_~@~-~.io|~ [at] ~ [dot] com|~(at)~.org|~[at]~.com",
    "phone": "(###) ###-####|###-###-####|###.###.####|+# (###) ###-####|+## ### #######|+###########|1-###-###-####",
    "ip": "%.%.%.%|10.#.%.%|%.%.#.#",
    "card": "################|#### #### #### ####|####-####-####-####|####.####.####.####",
    "ssn": "###-##-####",
    "iban": "??####################|??## #### #### #### #### ##|??##????##############",
    "name": "^ ^|^ ^|^ ?. ^|^ ^-^",
    "address": "### ^ Street|## ^ Road|#### ^ Avenue|# ^ ^ Lane|## ^ Drive|### ^ Boulevard|## ^ Street|### ^ Road",
}
# Context cues that precede a value. Names always have a cue; other kinds also appear without one.
_CONTEXT_CUES = {
    "email": "email|E-mail:|write to|contact",
    "phone": "call|Phone:|Tel.|fax",
    "ip": "IP|host|connected from",
    "card": "card|Card number:|paid with",
    "ssn": "SSN|SSN:|social security number",
    "iban": "IBAN|IBAN:|account",
    "name": "Mr.|Mrs.|Ms.|Dr.|Prof.|Dear|Name:|Signed,|Regards,|Herr|Frau|Monsieur|Madame|Sra.",
    "address": "lives at|Address:|ship to",
}
_NON_PII_TEMPLATES = (
    "####|##|#|###|#.#|#.##.#|v#.#.#|version #.#.|####-##-##|##/##/####|##.##.####|##:##|$##.##|#,###|#,###,###|(####)|"
    "###-###|####-####|##-##|ISBN ###-#-##-######-#|No. #####|??-####|????|?? ??-?? #.#.|https://~.com/~|www.~.org|@~|"
    '~.~|~_~|~ = "~#~##~###~#"|##########|########|^ ^|^ ^ ^|the ??? ^ ^,|^ #|## ^ ####|### ^ ~|the ~ road|# ~ drive|'
    "[#]|(~)|[~]|~***|?????**|~ * ~|^ * ^ * ~|~ ** ^|*|*~*|~* ^* ^|^ ^ ^ ^ ^ ^ ^ ^|^. ^. ^|^, ^|^ ^ *|#* ^ ^|"
    "?? ??, ?? ? ?? ??. ?? ?? ??|??* ??* ??|~-~|*~*~*|~*~ **~|^ ^ ^ ^ ^ ^ ^ ^ ^ ^ ^ ^ ^ ^ ^ ^"
)
_PROSE_TEMPLATES = "~|~|~|~|~,|~.|~. ^|^|^.|^. ?|?."
_COMMON_WORDS = "the of and to in a is that for with at on from by number de la le en der die el".split()


def generate_labelled_examples(
    spark: SparkSession, num_examples: int = NUM_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate ``num_examples`` lines of ``text`` with ground-truth ``spans``, deterministic for a given ``seed``."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        [_generate_line(rng) for _ in range(num_examples)],
        f"text string, spans {SPANS_TYPE}",
    )


def _generate_line(rng: random.Random) -> tuple[str, list[tuple]]:
    text = _generate_prose(rng, rng.randrange(4))
    spans = []
    for _ in range(2):
        if rng.random() < 0.35:
            kind = rng.choice(list(_PII_TEMPLATES))
            if kind == "name" or rng.random() < 0.3:
                text += rng.choice(_CONTEXT_CUES[kind].split("|")) + " "
            value = _fill_template(rng, _PII_TEMPLATES[kind])
            spans.append((kind, len(text), len(text) + len(value), False))
        else:
            value = _fill_template(rng, _NON_PII_TEMPLATES)
        text += (
            value
            + rng.choice(["", "", "", ",", "."])
            + " "
            + _generate_prose(rng, rng.randrange(4))
        )
    return text.rstrip(), spans


def _generate_prose(rng: random.Random, num_words: int) -> str:
    return "".join(
        _fill_template(rng, f"{_PROSE_TEMPLATES}|{rng.choice(_COMMON_WORDS)}") + " "
        for _ in range(num_words)
    )


def _fill_template(rng: random.Random, templates: str) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: str(rng.randrange(256)),
        "~": generate_word,
        "^": lambda: generate_word().title(),
        "?": lambda: rng.choice(string.ascii_uppercase),
        "*": lambda: rng.choice(string.punctuation),
    }
    return re.sub(
        "[#%~^?*]",
        lambda match: generators[match[0]](),
        rng.choice(templates.split("|")),
    )

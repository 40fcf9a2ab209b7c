"""Generate a small synthetic training set for the PII tagger, for users without labelled data.

All values are generated from the templates below. In a template, ``#`` is a digit, ``%`` an integer
from 0 to 255, ``~`` a group of hex digits, ``^`` an uppercase letter, ``_`` a word and ``*`` a
capitalised word.
"""

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from panelrisk.defaults import SEED
from panelrisk.frames import create_local_df
from panelrisk.llm.span_tagger import Span

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Format templates for each PII kind.
PII_TEMPLATES = {
    "email": (
        "_@_.com",
        "_.##@_._.org",
        "_._@_#.net",
        "_ [at] _ [dot] com",
        "_(at)_.org",
    ),
    "ip": ("%.%.%.%", "%.%.%.%", "~:~:~:~:~:~:~:~"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": ("+# (###) ###-####", "(###) ###-####", "###-###-####", "+## ## #######"),
    "national_id": ("###-##-####",),
    "account": ("^^####################", "^^## #### #### #### #### ##"),
    "address": (
        "## * Street",
        "### * * Avenue",
        "#### * Road",
        "# * Lane",
        "### * Boulevard",
    ),
    "name": ("* *", "* *", "* ^. *"),
}

# Only the preceding context distinguishes a name from other capitalised words.
NAME_CUES = (
    "Mr.",
    "Mrs.",
    "Ms.",
    "Dr.",
    "Prof.",
    "my name is",
    "signed by",
    "Frau",
    "Mme",
    "Sra.",
)

# Text that resembles PII but should not be tagged.
HARD_NEGATIVE_TEMPLATES = [template.strip() for template in """
        ## | ### | #### | ###### | #.# | #.#.# | ##.## | #,### | +## | (####) | [#] | ^^## |
        version #.#. | version #. | ####-##-## | ##/##/#### | ##:##:## | ####-#### | ###-### |
        #### #### | * * | * * * | ^^^ * * *, | ^^ ^^-^^ #.#. | ## * * | is * * | by * * |
        _. ^. * | ^. * | * ^. * | _. * * | _._.com | @_ | _-_ | _/_ | (_) | _: _ |
        ~~ | ~~~~~~~~~~ | _ = "~~~~~~~~" | _ = "~~~~~~~~~~" | _~~~~~~~~ | ^^^^#^^^^^^#^^#^^^^^
    """.split("|")]

# Tokens that occur in long runs in headlines, menus and spam. They teach the tagger to end spans.
RUN_TEMPLATES = ("*", "*", "*", "^", "*.", "_", "_.", "at", "^^^^", "##")

COMMON_WORDS = (
    "the of and to a in is by at for with that it on de la que der die und et".split()
)

# Punctuation styles found in crawled text: prose, exclamations, tables and symbol noise.
_WORD_ENDINGS = (
    *[("", "", "", "", "", "", "", "", ",", ".")] * 6,
    ("!!", "!", "?", ""),
    (" |", " -", ";"),
    ("###", "***", "$$$", "%%%", "&&&", "..."),
)


def create_synthetic_examples(
    spark: SparkSession, num_rows: int = 4_000, seed: int = SEED
) -> DataFrame:
    """Create a DataFrame of ``num_rows`` synthetic ``text`` lines with their labelled ``spans``."""
    return create_local_df(
        spark, generate_synthetic_lines(num_rows, seed), LABELLED_SCHEMA
    )


def generate_synthetic_lines(num_rows: int, seed: int) -> list[tuple[str, list[Span]]]:
    rng = Random(seed)
    return [_generate_line(rng) for _ in range(num_rows)]


def _generate_line(rng: Random) -> tuple[str, list[Span]]:
    text, spans = "", []
    endings = rng.choice(_WORD_ENDINGS)
    apply_case = rng.choice([str] * 8 + [str.upper, str.capitalize])
    for _ in range(rng.randint(1, 16)):
        draw = rng.random()
        if draw < 0.12:
            kind = rng.choice(list(PII_TEMPLATES))
            if kind == "name":
                text += f"{rng.choice(NAME_CUES)} "
            value = _fill_template(rng.choice(PII_TEMPLATES[kind]), rng)
            value = (
                value.upper() if kind == "email" and apply_case is str.upper else value
            )
            spans.append(Span(kind, len(text), len(text) + len(value)))
        elif draw < 0.26:
            value = _fill_template(rng.choice(HARD_NEGATIVE_TEMPLATES), rng)
            value = value.upper() if rng.random() < 0.2 else value
        elif draw < 0.28:
            value = _fill_template(
                " ".join([rng.choice(RUN_TEMPLATES)] * rng.randint(3, 30)), rng
            )
        else:
            value = apply_case(
                rng.choice(COMMON_WORDS) if draw < 0.45 else _generate_word(rng)
            )
            value = (
                value[0].upper() + value[1:]
                if not text or text.endswith(". ")
                else value
            )
        text += f"{value}{rng.choice(endings)} "
    return text.rstrip(), spans


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: str(rng.randrange(256)),
        "~": lambda: f"{rng.getrandbits(16):x}",
        "^": lambda: rng.choice(string.ascii_uppercase),
        "_": lambda: _generate_word(rng, 2),
        "*": lambda: _generate_word(rng, 3).capitalize(),
    }
    return re.sub("[#%~^_*]", lambda match: generators[match[0]](), template)


def _generate_word(rng: Random, min_length: int = 1) -> str:
    length = rng.randint(min_length, rng.choice([6, 9, 9, 12, 22]))
    return "".join(rng.choices(string.ascii_lowercase, k=length))

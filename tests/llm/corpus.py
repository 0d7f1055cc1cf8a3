"""Small test corpora. All texts are synthetic."""

import random
import re

from spokeline.sources.tables import create_inline_table

COLUMNS = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count",
    "size",
    "spans",
    "anchors",
    "language",
    "text_hash",
    "row_key",
    "copies",
    "kept",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\n\n",
    "x",
    "\x00\x00 \x00",
    "É é é 😀\x1c日本語 ",
    "a\r\nb\r\na\r\n",
]
SYLLABLES = {
    "en": "th the ing er an re ly ed ou wh".split(),
    "de": "sch ein ung ber keit lich tz pf ü ge".split(),
    "ru": "ст но ени ов ра ко пр ть ый ж".split(),
}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def generate_text(seed, n_words, lang="en"):
    """Generate sentences of synthetic words, with a line break after some sentences."""
    rng = random.Random(f"{seed} {lang}")
    parts = []
    starts_sentence = True
    for n_remaining in reversed(range(n_words)):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        ends_sentence = not n_remaining or rng.random() < 0.12
        punctuation = (
            "." if ends_sentence else rng.choice(["", "", "", "", "", "", ","])
        )
        parts += [
            word.capitalize() if starts_sentence else word,
            punctuation,
            "\n" if ends_sentence and rng.random() < 0.3 else " ",
        ]
        starts_sentence = ends_sentence
    return "".join(parts[:-1])


def make_documents_df(spark, rows, partitions=3):
    """Build a DataFrame from rows of up to four ``COLUMNS``, adding columns that collide with the operators' own."""
    df = create_inline_table(
        spark, [(*row, None, None)[:4] for row in rows], COLUMNS
    ).repartition(partitions)
    return df.selectExpr("*", *(f"'other' AS `{name}`" for name in CONFLICTING_COLUMNS))


def sort_rows(rows):
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)

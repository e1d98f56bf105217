"""Test helpers and a small edge-case corpus. All texts are synthetic."""

import os
import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import frame, get_physical_plan
from tickbars.schemas import LONG, STRING, schema

DOCUMENT_SCHEMA = schema(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)
BENCHMARK_SCHEMA = schema(item_id=LONG, text=STRING)

# Names that collide with the operators' intermediate and output columns, or that require quoting.
CONFLICTING_COLUMNS = (
    "rank count line line_no length probe point scope kept words content bucket block class_id"
    " n_words n_hit starts ids part host tokenizer n_tokens a.b c`d"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "one",
    "  two words \n",
    "nul\x00byte no\u00a0break\u2003 wide  \u3000 space \x85 next\u2028line",
    "ÉCOLE École école 𝔘𝔫𝔦 漢字かな 🙂🙂 it's I'll <|endoftext|> <s> </s>",
    "again " * 300,
    "x" * 40_000,
]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su tä vé wi".split()


def words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` random words with punctuation and line breaks."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 2], k=n_words)
    return "".join(
        word + sep for word, sep in zip(words(rng, n_words), separators)
    ).strip()


def mutate_words(rng: random.Random, text: str, n_mutations: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_mutations):
        tokens[index] += rng.choice(["s", "ly", "ment"])
    return " ".join(tokens)


def make_document(doc_id, text, lang="en", source="web") -> dict:
    return dict(
        zip(
            DOCUMENT_SCHEMA.names,
            (doc_id, text, lang, source, text and len(text) or None),
        )
    )


def make_edge_case_corpus() -> list[dict]:
    rng = random.Random(5)
    base_texts = [generate_text(rng, rng.randint(15, 300)) for _ in range(60)]
    shared_passage = generate_text(rng, 60)
    long_text = generate_text(rng, 20_000)
    texts = [
        *base_texts,
        *EDGE_CASE_TEXTS,
        long_text,
        mutate_words(rng, long_text, 30),
        *[base_texts[0]] * 50,
        *(mutate_words(rng, text, 2) for text in base_texts[1:20]),
        *(
            f"{generate_text(rng, n)} {shared_passage} {generate_text(rng, 30)}"
            for n in range(15)
        ),
    ]
    ids = rng.sample(range(-500, 500), len(texts) - 2) + [2**63 - 1, -(2**63)]
    labels = (["en", "en", "fr", None], ["web", "web", "books", None])
    rows = [make_document(*pair, *map(rng.choice, labels)) for pair in zip(ids, texts)]
    conflicting_rows = [
        {**rows[2], "text": None},
        {**rows[3], "text": "~ the greater text of this id"},
    ]
    rows += [
        rows[1],
        rows[1],
        *conflicting_rows,
        make_document(None, base_texts[5]),
        dict.fromkeys(DOCUMENT_SCHEMA.names),
    ]
    rng.shuffle(rows)
    return rows


def deduplicate_rows(rows: list[dict]) -> list[dict]:
    """Return the row with the greatest text (nulls lowest) per non-null id, sorted by id."""
    rows_with_id = (row for row in rows if row["doc_id"] is not None)
    sorted_rows = sorted(
        rows_with_id,
        key=lambda row: (row["doc_id"], row["text"] is not None, row["text"]),
    )
    return list({row["doc_id"]: row for row in sorted_rows}.values())


def texts_by_id(rows: list[dict]) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in deduplicate_rows(rows)}


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_documents_df(spark, texts: list[str | None]) -> DataFrame:
    return frame(
        spark, [make_document(*pair) for pair in enumerate(texts)], DOCUMENT_SCHEMA
    )


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_native_plan(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "Loop")
        if node in plan
    ]

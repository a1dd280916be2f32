"""Small synthetic corpora for the tests."""

import re
from random import Random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' internal columns, including case variants.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "Size",
    "node",
    "group",
    "label",
    "words",
    "lines",
    "kept",
    "score",
    "shard",
    "copies",
    "hits",
    "a.b",
]

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wä zé".split()
_STOPWORDS = {
    "en": "the of and to in is it was".split(),
    "de": "der die und das von mit ist den".split(),
}


def generate_text(seed, num_words=80, lang="en") -> str:
    """Generate random sentences in which about a third of the words are stopwords for `lang`."""
    rng = Random(seed)
    words = [
        (
            rng.choice(_STOPWORDS[lang])
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]
    return " ".join(
        f"{' '.join(words[i : i + 9]).capitalize()}." for i in range(0, num_words, 9)
    )


def replace_random_words(text: str, num_replacements: int, seed) -> str:
    """Replace `num_replacements` randomly chosen words with random tokens."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(texts) -> list[tuple]:
    return [(doc_id, text, "en", f"s{doc_id % 3}") for doc_id, text in enumerate(texts)]


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, extreme IDs, and duplicate IDs and rows."""
    duplicate_row = (1_000, generate_text("twice"), "en", "s0")
    return [
        (1_001, None, "en", "s0"),
        (1_002, "", None, "s1"),
        (1_003, " \t\n\r\n", "en", None),
        (1_004, "one", "xx", "É"),
        (1_005, generate_text("long", 30_000).replace(". B", ".\nB"), "en", "s2"),
        (1_006, "y" * 1_200_000, "en", ""),
        (1_007, "naïve İ 😀\x0bK\x00z   " * 30, None, None),
        (None, generate_text("no id"), "en", "s1"),
        (None, None, None, None),
        (-(2**63), generate_text("lowest"), "en", "s1"),
        (2**63 - 1, generate_text("lowest"), "en", "s2"),
        (1_000, generate_text("same id"), "en", "s0"),
        duplicate_row,
        duplicate_row,
    ]


def in_order(rows) -> list[tuple]:
    """Sort rows by ID, with nulls last."""
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))


def make_documents_df(spark, rows, num_partitions=3):
    """Create a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).repartition(num_partitions)
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def connected_component_ids(num_nodes: int, has_edge) -> list[int]:
    """Label each node with the smallest node ID in its connected component by checking all pairs."""
    labels = list(range(num_nodes))
    for i in range(num_nodes):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels

"""Helpers for building small synthetic corpora."""

from random import Random

from nightrate.operators.bounded import create_local_df

SYLLABLES = "ka lo mi ne ru ta vo si pe du än é ño".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "non breaking spaces 😀 \x00 İK",
    "x" * 5000,
]
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row rank digest node size key score ticket origin copies head length start".split()
)


def prose(random: Random, n_words: int) -> str:
    words = (
        "".join(random.choices(SYLLABLES, k=random.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(word + random.choice("      \n") for word in words).strip()


def apply_random_edits(random: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in random.sample(range(len(words)), n_edits):
        words[i] = f"changed{random.randrange(10**6)}"
    return " ".join(words)


def make_documents(spark, texts, ids=None):
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return create_local_df(spark, rows, "doc_id long, text string")


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in CLASHING_COLUMNS), "7 AS `a.b`"
    )


def record_results(func, results: list):
    """Wrap ``func`` so that each return value is also appended to ``results``."""

    def wrapper(*args):
        results.append(func(*args))
        return results[-1]

    return wrapper

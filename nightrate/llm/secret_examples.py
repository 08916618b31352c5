"""Bootstrap secret detection training data for a corpus with no labeled findings.

Random credentials in public formats, and hard negatives, are injected into snippets of corpus text.
High-confidence matches in the corpus are added as positives, and long plain words as negatives.
"""

from __future__ import annotations

import math
import re
import string
import uuid
from functools import partial
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame

from nightrate.llm import frames
from nightrate.llm.char_network import AFTER, BEFORE
from nightrate.llm.secret_rules import RULES, Candidate, candidates

FINDINGS_SCHEMA = (
    "kind string, before string, value string, after string, is_secret boolean"
)

_ALPHANUMERIC = string.ascii_letters + string.digits
_UPPER_ALPHANUMERIC = string.ascii_uppercase + string.digits
# Well-known credential formats: prefix, alphabet, and min and max length after the prefix.
_CREDENTIAL_FORMATS = (
    ("ghp_", _ALPHANUMERIC, 36, 36),
    ("glpat-", _ALPHANUMERIC + "_-", 20, 20),
    ("xoxb-", _ALPHANUMERIC + "-", 40, 52),
    ("sk_live_", _ALPHANUMERIC, 24, 48),
    ("sk-", _ALPHANUMERIC, 32, 48),
    ("AIza", _ALPHANUMERIC + "_-", 35, 35),
    ("ASIA", _UPPER_ALPHANUMERIC, 16, 16),
    ("eyJ", _ALPHANUMERIC + "_-", 30, 110),
    ("", _ALPHANUMERIC + "+/", 24, 64),
    ("", _ALPHANUMERIC, 20, 44),
    ("", "0123456789ABCDEF", 32, 64),
)
_PASSWORD_FORMATS = (("", _ALPHANUMERIC + "!#$%&*?", 8, 20), ("", _ALPHANUMERIC, 8, 18))
_PLACEHOLDERS = (
    "<password> ${DB_PASSWORD} ******** xxxxxxxx YOUR_KEY_HERE {{secret}} None".split()
)
_ASSIGNMENT_TEMPLATES = (
    "pwd={} ",
    'pass = "{}"',
    "passphrase: {}\n",
    "DB_PASS='{}'",
    'PASSWORD = "{}"',
    '"access_key": "{}",',
    "private_key: {}\n",
    "auth={} ",
    "postgres://admin:{}@db",
    "https://deploy:{}@git",
)
_GENERIC_TEMPLATES = ("{} ", "{} ", "{}. ", "{}\n", '"{}" ', "({}) ", "= {} ")
_AUTH_TEMPLATES = ("Authorization: Bearer {}\n", "X-Api-Key: {}\n", "--token {} ")


def build_training_findings(docs: DataFrame, n_planted: int = 8000) -> DataFrame:
    """Return the corpus's distinct unambiguous findings, plus synthetic ones from every document.

    One value is injected per document, or more if needed to reach ``n_planted`` in total.
    """
    texts = docs.select("doc_id", frames.text_or_empty().alias("text"))
    generate_synthetic = partial(
        _generate_synthetic_findings, math.ceil(n_planted / max(docs.count(), 1))
    )
    corpus_findings = frames.map_chunks(
        texts, _label_obvious_findings, FINDINGS_SCHEMA
    ).distinct()
    return frames.map_chunks(texts, generate_synthetic, FINDINGS_SCHEMA).union(
        corpus_findings
    )


def _label_obvious_findings(docs: pa.RecordBatch) -> dict:
    labeled = ((match, RULES[match.rule].certain) for match in candidates(docs["text"]))
    return _to_columns(
        [
            (match, is_certain)
            for match, is_certain in labeled
            if is_certain or _is_word(match.finding[1])
        ]
    )


def _generate_synthetic_findings(each: int, hosts: pa.RecordBatch) -> dict:
    examples = [
        _inject_synthetic_value(
            Random(f"{doc['doc_id']} {len(doc['text'])} {i}"), doc["text"]
        )
        for doc in hosts.to_pylist()
        for i in range(each)
    ]
    labeled = []
    for match in candidates(
        pa.array([snippet for snippet, _, _ in examples], pa.string())
    ):
        _, start, is_secret = examples[match.row]
        if match.value_start <= start < match.end and not RULES[match.rule].certain:
            labeled.append((match, is_secret))
    return _to_columns(labeled)


def _to_columns(labeled: list[tuple[Candidate, bool]]) -> dict:
    rows = [(RULES[match.rule].kind, *match.finding, label) for match, label in labeled]
    names = ("kind", "before", "value", "after", "is_secret")
    return {name: [row[i] for row in rows] for i, name in enumerate(names)}


def _is_word(value: str) -> bool:
    return value.isalpha() and (value[1:].islower() or value.isupper())


def _inject_synthetic_value(rng: Random, text: str) -> tuple[str, int, bool]:
    """Return a snippet of ``text`` with a value injected, the value's start offset and its label."""
    pos = text.rfind(" ", 0, rng.randint(0, len(text))) + 1
    is_secret = rng.random() < 0.5
    template = rng.choice(
        rng.choice(
            (
                _ASSIGNMENT_TEMPLATES,
                _GENERIC_TEMPLATES,
                _GENERIC_TEMPLATES + _AUTH_TEMPLATES,
            )
        )
    )
    if is_secret:
        is_password = template in _ASSIGNMENT_TEMPLATES and rng.random() < 0.6
        prefix, alphabet, min_length, max_length = rng.choice(
            _PASSWORD_FORMATS if is_password else _CREDENTIAL_FORMATS
        )
        value = prefix + "".join(
            rng.choices(alphabet, k=rng.randint(min_length, max_length))
        )
    elif template in _ASSIGNMENT_TEMPLATES and rng.random() < 0.4:
        value = rng.choice(_PLACEHOLDERS)
    else:
        value = _generate_hard_negative(
            rng, re.findall("[a-z]{2,}", text[pos : pos + 300].lower())
        )
    before, after = template.split("{}")
    before = text[max(pos - BEFORE, 0) : pos] + before
    return before + value + after + text[pos : pos + AFTER], len(before), is_secret


def _generate_hard_negative(rng: Random, vocabulary: list[str]) -> str:
    """Generate a long non-secret string, such as a compound word, identifier, path or number."""
    common_words = "config default user service request handler factory value index image local".split()
    words = rng.choices(
        rng.choice((vocabulary or common_words, common_words)), k=rng.randint(4, 7)
    )
    return rng.choice(
        (
            "".join(words),
            "".join(words).capitalize(),
            "".join(words).upper(),
            "".join(map(str.capitalize, words)),
            "_".join(words),
            "_".join(words).upper(),
            "-".join([*words, str(rng.randint(1, 2030))]),
            "/" + "/".join(words),
            str(uuid.UUID(int=rng.getrandbits(128))),
            str(rng.randrange(10**19, 10**23)),
            rng.choice("-_x0") * rng.randint(20, 60),
        )
    )

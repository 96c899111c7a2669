"""Secret scanning with a random forest that removes false positives.

Candidates are long runs of key-like characters that hold a digit, quoted values
that are assigned to a name, and any value that follows a credential's name. Each is described by its length, character
transitions, dictionary coverage, the path it was found in and the words around
it. A random forest trained on labelled findings then tells secrets from
identifiers, numbers, host names and placeholders. Built-in examples of both kinds
always take part in the training, so there is a forest for every input.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.simhash import ROW_KEYS, row_keys
from stockyard.session import shared_root

# "=" only ends a key, as padding: in NAME=value the value starts behind it.
KEY_LIKE = re.compile(r"(?<![\w+/.-])(?=[A-Za-z+/_.-]*[0-9])[A-Za-z0-9+/_.-]{16,}={0,2}(?![\w+/=.-])")
ASSIGNED = re.compile(r"""[=:][ \t]*["']([^"'\s]{8,})["']""")
# A sign that may follow a name, and the value behind it.
SIGN = re.compile(r"""(?<=[\w."' \t-])[=:]""")
VALUE = re.compile(r"""[ \t]*["']?([^\s"'<>]{5,}[^\s"'<>.,;:)\]}])""")
CREDENTIAL_NAME = re.compile(
    r"""(?i)(?:token|secret|password|passwd|passphrase|pwd|credential|(?:api|access|private|auth|secret)[_-]?key)s?"""
    r"""(?![a-z])[\w.-]{0,30}["']?[ \t]*$"""
)
# Every credential's name holds one of these.
NAME_PARTS = ("token", "secret", "pass", "pwd", "credential", "key")
CREDENTIAL_WORDS = re.compile(r"(?i)token|secret|passw|api.?key|access.?key|private.?key|credential|auth|bearer|pwd")
PLACEHOLDER_WORDS = re.compile(r"(?i)example|sample|dummy|placeholder|changeme|your[_-]|xxxx|fake|redacted|test")
TEST_PATHS = re.compile(r"(?i)test|example|sample|fixture|mock|doc")
# Words whose presence in a value speaks against a random key.
DICTIONARY = (
    "access account admin application assets build cache client cloud code config content core data database "
    "default design document domain download email engine error example file folder format frame function group "
    "handler host html image index input item json library link list local login mail manager master message "
    "model module name network node number object output package page parser password path plugin private "
    "process production profile project public query release report request response sample schema script "
    "secret section server service session setting source state static status storage stream string style "
    "system table target template test text time title token type update user value version view widget"
).split()
WORDS_IN_VALUE = re.compile("|".join(sorted(DICTIONARY, key=len, reverse=True)), re.I)
BEFORE, AFTER = 60, 30

FEATURES = [
    "length", "digits", "upper", "transitions", "repeats", "entropy", "hexadecimal", "dictionary",
    "path_depth", "path_is_test", "credential_before", "placeholder_near", "assigned", "quoted",
]
FINDING = "start long, value string, " + ", ".join(f"{f} double" for f in FEATURES)
MAX_LABELLED = 20_000
REPLACEMENT = "[secret removed]"


def describe(value: str, before: str, after: str, path: str | None) -> list[float]:
    """The features of one candidate, in the order of ``FEATURES``."""
    n = len(value)
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "o" for c in value]
    counts = Counter(value)
    covered = sum(len(m) for m in WORDS_IN_VALUE.findall(value))
    near = before.rstrip("\"' \t")
    return [
        float(n),
        kinds.count("d") / n,
        kinds.count("u") / n,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        sum(a == b for a, b in zip(value, value[1:])) / n,
        -sum(c / n * math.log2(c / n) for c in counts.values()),
        sum(c in "0123456789abcdefABCDEF" for c in value) / n,
        covered / n,
        float((path or "").count("/")),
        float(bool(TEST_PATHS.search(path or ""))),
        float(bool(CREDENTIAL_WORDS.search(before))),
        float(bool(PLACEHOLDER_WORDS.search(before + value + after))),
        float(near.endswith(("=", ":"))),
        float(before[-1:] in ("'", '"') and after[:1] == before[-1:]),
    ]


def credential_values(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the values that follow a credential's name, from left to right.

    The search goes on behind each value, so a text is read about once.
    """
    sign = SIGN.search(text)
    while sign:
        at = sign.end()
        before = text[max(0, sign.start() - BEFORE) : sign.start()]
        lowered = before.lower()
        if any(part in lowered for part in NAME_PARTS) and CREDENTIAL_NAME.search(before):
            value = VALUE.match(text, at)
            if value:
                yield value.span(1)
                at = value.end()
        sign = SIGN.search(text, at)


def candidates(text: str | None) -> list[tuple[int, str]]:
    """Start and value of each candidate in a text, in order; none overlap."""
    text = text or ""
    spans = {m.span(1) for m in ASSIGNED.finditer(text)} | {m.span() for m in KEY_LIKE.finditer(text)}
    spans |= set(credential_values(text))
    found, end = [], 0
    for a, b in sorted(spans, key=lambda s: (s[0], -s[1])):
        if a >= end:
            found.append((a, text[a:b]))
            end = b
    return found


def examples(per_kind: int = 40, seed: int = 7) -> list[tuple[int, list[float]]]:
    """Label and features of built-in findings: invented secrets (1) and harmless values (0), always the same."""
    rng = random.Random(seed)

    def some(alphabet: str, n: int) -> str:
        return "".join(rng.choice(alphabet) for _ in range(n))

    def word() -> str:
        return "".join(rng.choice("bcdfghlmnprst") * rng.choice((1, 1, 1, 2)) + rng.choice("aeiou") for _ in range(rng.randint(2, 4)))

    lower, digits = string.ascii_lowercase, string.digits
    mixed = string.ascii_letters + digits
    secrets = [
        lambda: some("0123456789abcdef", rng.choice((20, 32, 40, 64))),
        lambda: "AKIA" + some(string.ascii_uppercase + digits, 16),
        lambda: "ghp_" + some(mixed, 36),
        lambda: some(mixed + "+/", 40),
        lambda: some(digits, rng.randint(6, 12)) + some("abcdef", 6) + some(digits, rng.randint(2, 6)),  # typed by hand
    ]
    passwords = [
        lambda: word().capitalize() + some(digits, 2) + word() + some("&!#%$*@", 1) + some(digits, 1),
        lambda: word() + word() + word() + word(),
        lambda: some(mixed + "&!#%$*@", rng.randint(8, 16)),
    ]
    harmless = [
        lambda: some(digits, rng.randint(16, 20)),
        lambda: f"{word()}.{word()}.{word()}{some(digits, 2)}.com",
        lambda: f"{word()}/{word()}/{word()}_{some(digits, 2)}.html",
        lambda: f"{rng.choice(DICTIONARY)}-{rng.choice(DICTIONARY)}-{rng.choice(DICTIONARY)}-{some(digits, 2)}",
        lambda: f"20{some(digits, 2)}-0{some('123456789', 1)}-1{some(digits, 1)}T10:{some('12345', 2)}:00",
    ]
    plain = [lambda: rng.choice(("required", "string", "optional", "missing", "invalid", "expired", "unknown", "hidden"))]
    placeholders = [lambda: f"your_{word()}_here", lambda: f"example_{word()}_123", lambda: "changeme" + some(digits, 3)]
    names = ["token", "api_key", "DB_PASSWORD", "password", "client_secret", "ACCESS_KEY"]
    assigned = ['{} = "{}"', "{}: '{}'", "{}={}", "{}: {}"]
    found = []

    def add(label: int, kinds: list, write: Callable[[str], str]) -> None:
        for kind in kinds:
            for _ in range(per_kind):
                value = kind()
                before, after = write(value).rsplit(value, 1)
                path = rng.choice((None, word(), f"{word()}/{word()}", f"{word()}/test/{word()}"))
                found.append((label, describe(value, before[-BEFORE:], after[:AFTER], path)))

    def named(value: str) -> str:
        return f"{word()} {rng.choice(assigned).format(rng.choice(names), value)} {word()}"

    def other(value: str) -> str:
        return f"{word()} {rng.choice(assigned).format(rng.choice(('id', 'host', 'file', 'name')), value)} {word()}"

    def bare(value: str) -> str:
        return f"{word()} {value} {word()}"

    def behind_a_credential(value: str) -> str:
        return f'token = "{some(lower, 12)}" {word()} {value} {word()}'

    add(1, secrets + secrets + passwords + passwords, named)
    add(1, secrets, bare)
    for write in (bare, other, behind_a_credential):
        add(0, harmless, write)
    add(0, plain + plain + placeholders, named)
    return found


def find_candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate: ``doc_id``, row keys, ``start``, ``value`` and the features.

    ``docs`` has ``doc_id``, ``text`` and ``source``, which serves as the path;
    further columns are ignored and any column may be NULL. Repeated rows give
    repeated findings.
    """
    columns = ["doc_id", *ROW_KEYS]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for *ids, text, path in batch[[*columns, "text", "source"]].itertuples(index=False, name=None):
                for start, value in candidates(text):
                    end = start + len(value)
                    features = describe(value, text[max(0, start - BEFORE) : start], text[end : end + AFTER], path)
                    rows.append((*ids, start, value, *features))
            found = pd.DataFrame(rows, columns=[*columns, "start", "value", *FEATURES])
            yield found.astype({"doc_id": "Int64"})

    keyed = docs.select("doc_id", *row_keys(F.col("doc_id"), F.col("text")), "text", F.col("source").cast("string"))
    return keyed.mapInPandas(scan, f"doc_id long, text_key long, row_key long, {FINDING}")


def certain_labels() -> Column:
    """1 or 0 for findings whose nature is beyond doubt, NULL for the others.

    Keys with a provider's prefix and random-looking values assigned to a
    credential's name are secrets. Numbers, values made of dictionary words and
    values that hold a placeholder's word are not. Such a word in the text around a
    value proves nothing; what it is worth is left to the forest.
    """
    prefixed = F.col("value").rlike("^(AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_[0-9A-Za-z]{36}|^xox[abprs]-|^sk_live_")
    random = (F.col("entropy") > 3) & (F.col("digits") > 0.1) & (F.col("dictionary") < 0.2)
    named = (F.col("credential_before") + F.col("assigned") + F.col("quoted")) == 3
    harmless = (F.col("digits") > 0.9) | (F.col("dictionary") > 0.5) | F.col("value").rlike(PLACEHOLDER_WORDS.pattern)
    plain = (F.col("credential_before") == 0) & (F.col("assigned") == 0)
    return F.when(harmless, 0).when(prefixed | (named & random), 1).when(plain & (F.col("entropy") < 3), 0)


def train(labelled: DataFrame, *, max_labelled: int = MAX_LABELLED, seed: int = 1) -> RandomForestClassificationModel:
    """A forest fitted on findings with a ``label`` of 0 or 1, about ``max_labelled`` rows of each at most.

    Rows without a label are ignored. The built-in examples are always added; those
    of a label weigh as much as all given findings with it, however many there are.
    """
    labelled = labelled.where(F.col("label").isin(0, 1))
    sizes = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    fixed = examples()
    weights = {k: sum(label == k for label, _ in fixed) / min(n, max_labelled) for k, n in sizes.items()}

    def by_label(values: dict[int, float]) -> Column:
        return reduce(lambda c, k: c.when(F.col("label") == k, float(values[k])), values, F.when(F.lit(False), 0.0))

    share = by_label({k: max_labelled / n for k, n in sizes.items()})
    picked = labelled.where(F.pmod(F.xxhash64("row_key", "start"), F.lit(1_000_000)) / 1_000_000 < share)
    picked = picked.select(F.col("label").cast("double").alias("label"), by_label(weights).alias("weight"), *FEATURES)
    built_in = labelled.sparkSession.createDataFrame([(float(k), 1.0, *x) for k, x in fixed], picked.schema)
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", weightCol="weight", numTrees=24, maxDepth=6, seed=seed, maxMemoryInMB=64
    )
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(picked.unionByName(built_in))
    model = forest.fit(rows.select("features", "label", "weight"))
    return model.copy()  # without the training summary, which holds the session and cannot always be sent to tasks


def classify(findings: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """``findings`` with ``score`` (0 to 1) and ``is_secret``."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(findings)
    scored = model.transform(rows).withColumn("score", vector_to_array("probability")[1])
    return scored.withColumn("is_secret", F.col("score") >= 0.5).select(*findings.columns, "score", "is_secret")


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """All candidates of ``docs``, judged by a forest trained on ``labelled`` findings.

    Without ``labelled`` the forest learns from those findings in ``docs`` that
    ``certain_labels`` can label, and judges all of them.
    """
    shared_root(docs.sparkSession)
    found = find_candidates(docs).checkpoint()
    return classify(found, train(found.withColumn("label", certain_labels()) if labelled is None else labelled))


def redact(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; all rows and columns stay.

    ``n_chars`` is set anew where a text changed.
    """
    secrets = scan_secrets(docs, labelled).where("is_secret").groupBy(*ROW_KEYS)
    longest_first = F.reverse(F.array_sort(F.collect_set(F.struct(F.length("value").alias("n"), "value"))))
    values = secrets.agg(longest_first.alias("secrets"))
    keyed = docs.select(F.struct("*").alias("row"), *row_keys(F.col("doc_id"), F.col("text")))
    clean = F.aggregate("secrets", F.col("row.text"), lambda t, s: F.replace(t, s["value"], F.lit(REPLACEMENT)))
    joined = keyed.join(values, ROW_KEYS, "left").withColumn("clean", clean)
    changed = F.col("secrets").isNotNull()
    new = {"text": F.col("clean"), "n_chars": F.char_length("clean").cast("long")}
    return joined.select(
        *[F.when(changed, new[c]).otherwise(F.col(f"row.`{c}`")).alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns]
    )

"""Finds personal data and credentials in texts.

Four kinds follow fixed patterns and are always reported.  Other spans that look like an
identifier, a secret or a person's name are candidates, and so is whatever follows a word like
"password": patterns, word lists and the words before a span vote on each.  The reliability of every labeler is estimated from all votes of the corpus,
and a logistic classifier trained on the resulting probabilities decides which spans to add.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlens.llm.blocks import slices
from sheetlens.llm.pieces import text_column
from sheetlens.llm.weak_labels import posteriors

KINDS = ("email", "ip", "card", "phone")
EXTRA_KINDS = ("secret", "account", "name")
ORDER = {kind: i for i, kind in enumerate((*KINDS, *EXTRA_KINDS))}
#: A whole run of characters is taken at once, with or without what makes it an address, so that long runs take linear time.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?+")
_IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CONTEXT = re.compile(r"(?i)(token|passwor[dt]|passwd|pwd|secret|api[_ -]?key|access[_ -]?key|auth|bearer|iban|account|ssn)\W{0,4}$")
#: Beginnings that issuers give their keys.
ISSUED = ("AKIA", "ASIA", "ghp_", "gho_", "sk_live_", "sk-", "xoxb-", "xoxp-", "AIza", "glpat-", "eyJ")
_RUN = re.compile(r"[A-Za-z0-9_/+-]{12,}+")
_ISSUED = re.compile(rf"(?<![A-Za-z0-9])(?:{'|'.join(ISSUED)})")
_DIGIT = re.compile("[0-9]")
_PLAIN = re.compile(r"[A-Za-z]++(?:[_/+-][A-Za-z]++)*+[_/+-]?[0-9]{1,4}|[0-9/_+-]+")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")
#: What follows the name of a secret: all between quotes, or else up to the next blank.
_NAMED_SECRET = re.compile(
    r"""(?i)(?<![a-z])(?:passwor[dt]|passwd|pwd|passphrase|pin|secret|token|api[_ -]?key|access[_ -]?key)["']?"""
    r"""(\s*[:=]\s*|\s+(?:is|was|ist|est|es)\s+|\s+)(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']+))"""
)
_SECRET_WORDS = ("passw", "pwd", "passphrase", "pin", "secret", "token", "key")
_NAMED_NUMBER = re.compile(r"(?i)(?<![a-z])(?:ssn|social security(?: number| no\.?)?|account(?: number| no\.?)?)(\W{1,4}|\s+is\s+)([0-9](?:[ -]?[0-9])+)")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_SPACED_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_CAPITALS = re.compile(r"(?<!\w)[A-ZÀ-ÖØ-Þ][\w'’-]+(?: [A-ZÀ-ÖØ-Þ][\w'’-]+)*")
_TITLES = frozenset("Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Señor Señora".split())
_PERSON = re.compile(r"(?:\b(?:Mr|Mrs|Ms|Dr|Prof)\.|(?i:\bname(?: is)?\s*:?|\bnamed|\bich heiße|\bje m'appelle|\bme llamo))\s+$")
#: Common given names in English, German, French and Spanish.
GIVEN_NAMES = frozenset(
    "Adam Alan Albert Alejandro Alexander Alice Amanda Amy Ana Andrea Andreas Andrew Angela Anna Anne Anthony Antoine Antonio "
    "Barbara Beatriz Benjamin Bernd Brian Camille Carlos Carmen Caroline Catherine Charles Charlotte Chloe Christian Christine "
    "Christopher Claire Claudia Cristina Daniel David Deborah Diego Dieter Donald Edward Elena Elizabeth Emily Emma Eric Eva "
    "Fernando Florian Francisco François Frank Franz Friedrich George Gerhard Grace Guillaume Hannah Hans Heike Heinz Helen Helmut "
    "Henry Isabel Isabelle Jack Jacob Jacques James Jan Jane Javier Jean Jennifer Jessica Joan John Jonathan José Joseph Joshua "
    "Juan Julia Julie Jürgen Karen Karin Karl Katharina Kevin Klaus Laura Léa Linda Lisa Louis Lucas Lucía Luis Manuel Marc Margaret "
    "María Maria Marie Mark Markus Martin Mary Matthew Matthias Max Michael Michel Miguel Monika Nancy Nathalie Nicolas Nicole Olivia "
    "Pablo Patricia Patrick Paul Paula Pedro Peter Philippe Pierre Rachel Rafael Rebecca Richard Robert Rosa Rose Ruth Ryan Sabine "
    "Samuel Sandra Sara Sarah Sébastien Sergio Simon Sofía Sophie Stefan Stephanie Stephen Steven Susan Susanne Thomas Timothy "
    "Ursula Victoria Will William Wolfgang Yves".split()
)
#: Words after a given name that make it the name of a place or a thing.
_NO_FAMILY = frozenset("Avenue Bay Bridge Castle City College County Hall Hospital Island Lake Park River Road School Square Station Street University".split())
LABELERS = (
    "issued beginning", "words before", "even spread", "hexadecimal", "mixed classes", "account number", "ordinary word", "assigned", "given name",
)


def _passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _is_byte(digits: str) -> bool:
    """Whether a number of any length is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of the four fixed kinds, in characters."""
    found = []
    if "@" in text:
        found += [(*m.span(), "email") for m in _EMAIL.finditer(text) if m.group(1)]
    for m in _IP.finditer(text):
        if m.group(1) and all(map(_is_byte, m.group().split("."))):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m.group())
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((*m.span(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m.group()) <= 15:
                found.append((*m.span(), "phone"))
    return found


def _spread(value: str) -> float:
    """Bits a character, from the characters' own shares."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def _is_account(number: str) -> bool:
    """Whether the check digits of an international account number are right."""
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def _secret_votes(value: str, near: bool, assigned: int) -> tuple[int, ...]:
    digits = sum(c.isdigit() for c in value)
    bits = _spread(value)
    classes = any(c.isupper() for c in value) + any(c.islower() for c in value) + (digits > 0)
    plain = bool(_PLAIN.fullmatch(value)) if len(value) >= 12 else value.isalpha()
    return (
        int(value.startswith(ISSUED)),
        int(near),
        0 if len(value) < 12 else 1 if bits >= 3.2 else -1 if bits < 2.5 else 0,
        int(len(value) >= 24 and bool(re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value))),
        1 if classes >= 2 and 5 * digits >= len(value) else -1 if 12 * digits < len(value) else 0,
        int(bool(_IBAN.fullmatch(value))),
        -1 if plain else 0,
        assigned,
        0,
    )


def _long_runs(text: str) -> Iterator[tuple[int, int]]:
    """Long runs of letters and digits that have a digit, or what follows in them from the beginning of an issued key."""
    for m in _RUN.finditer(text):
        start, end = m.span()
        if not _DIGIT.search(text, start, end):
            key = _ISSUED.search(text, start, end)
            start = key.start() if key else end
        if end - start >= 12:
            yield start, end


def _possible(text: str) -> Iterator[tuple[int, int, str, tuple[int, ...]]]:
    """All candidates, those that say most about their span first."""
    for m in _SPACED_IBAN.finditer(text):
        value = m.group()
        while not _is_account(value.replace(" ", "")) and value.count(" ") > 3:  # a word in capitals may follow
            value = value.rpartition(" ")[0]
        right = _is_account(value.replace(" ", ""))
        value = value if right else m.group()
        near = bool(_CONTEXT.search(text[max(0, m.start() - 24) : m.start()]))
        yield m.start(), m.start() + len(value), "account", (0, int(near), 0, 0, 0, 1 if right else -1, 0, 0, 0)
    lower = text.lower()
    if "ssn" in lower or "social security" in lower or "account" in lower:
        for m in _NAMED_NUMBER.finditer(text):
            yield *m.span(2), "account", (0, 1, 0, 0, 0, int(bool(_SSN.fullmatch(m.group(2)))), 0, int(":" in m.group(1) or "=" in m.group(1)), 0)
    for m in _SSN.finditer(text):
        yield *m.span(), "account", (0, 0, 0, 0, 0, 1, 0, 0, 0)
    if any(word in lower for word in _SECRET_WORDS):
        for m in _NAMED_SECRET.finditer(text):
            start, end = m.span(m.lastindex)
            value = text[start:end] if m.lastindex < 4 else text[start:end].rstrip(".,;:)")
            if value:
                link = m.group(1).strip()
                assigned = 1 if link in (":", "=") else 0 if link else -1
                yield start, start + len(value), "account" if _IBAN.fullmatch(value) else "secret", _secret_votes(value, True, assigned)
    for start, end in _long_runs(text):
        near = bool(_CONTEXT.search(text[max(0, start - 24) : start]))
        yield start, end, "account" if _IBAN.fullmatch(text, start, end) else "secret", _secret_votes(text[start:end], near, 0)
    for m in _CAPITALS.finditer(text):
        words = m.group().split(" ")
        near = bool(_PERSON.search(text[max(0, m.start() - 16) : m.start()]))
        # other words with a capital may stand before the name, as at the start of a sentence
        first = next((i for i, w in enumerate(words[:-1]) if w in GIVEN_NAMES or w in _TITLES), 0 if near else None)
        if first is None:
            continue
        if words[first] in _TITLES and first + 1 < len(words):
            first, near = first + 1, True
        name = words[first:]
        start = m.start() + sum(len(w) + 1 for w in words[:first])
        known, thing = name[0] in GIVEN_NAMES, not _NO_FAMILY.isdisjoint(name)
        yield start, start + len(" ".join(name)), "name", (0, int(near), 0, 0, 0, 0, -int(thing), 0, int(known))


def candidates(text: str, taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str, tuple[int, ...]]]:
    """Further spans that may be personal, with the vote (1, 0 or -1) of each of LABELERS."""
    found: list[tuple[int, int, str, tuple[int, ...]]] = []
    covered = bytearray(len(text))
    for start, end, _ in taken:
        covered[start:end] = b"\1" * (end - start)
    for candidate in _possible(text):
        start, end = candidate[:2]
        if covered.find(1, start, end) < 0:
            found.append(candidate)
            covered[start:end] = b"\1" * (end - start)
    return found


def _each_text(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch in slices(batches, text):
        yield batch, text_column(batch, text).to_pylist()


def _train(votes: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Weights of a logistic classifier of the votes, fitted to their estimated probabilities."""
    inputs = np.column_stack([votes == 1, votes == -1, np.ones(len(votes))]).astype(float)
    target, share = posteriors(votes, counts), counts / max(1, counts.sum())
    weights = np.zeros(inputs.shape[1])
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-inputs @ weights))
        weights += 4.0 * (inputs.T @ (share * (target - guess)) - 1e-5 * weights)
    return weights


def find_spans(docs: DataFrame, text: str = "text", into: str = "found") -> DataFrame:
    """Adds ``into``: an array of structs start, stop, kind for each whole text, by start, then kind.

    Positions count characters; stop is exclusive.  Null and empty texts have an empty array,
    repeated rows each keep theirs.  The classifier is trained on the votes of all rows, which
    reach the driver as counts by vote pattern only (at most 3 ** labelers rows).
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for _, texts in _each_text(batches, text):
            for t in texts:
                seen.update(c[3] for c in candidates(t, fixed_spans(t)))
        yield pa.RecordBatch.from_pydict({"votes": pa.array(map(list, seen), pa.list_(pa.int64())), "n": pa.array(seen.values(), pa.int64())})

    patterns = docs.select(text).mapInArrow(vote, "votes array<bigint>, n bigint").groupBy("votes").agg(F.sum("n").alias("n")).collect()
    votes = np.array([r["votes"] for r in patterns], np.int64).reshape(-1, len(LABELERS))
    weights = _train(votes, np.array([r["n"] for r in patterns], np.int64))

    def personal(cast: tuple[int, ...]) -> bool:
        v = np.array(cast)
        return float(np.concatenate([v == 1, v == -1, [1]]) @ weights) >= 0

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("kind", pa.string())]))
        for batch, texts in _each_text(batches, text):
            out = []
            for t in texts:
                spans = fixed_spans(t)
                spans += [c[:3] for c in candidates(t, spans) if personal(c[3])]
                out.append([{"start": a, "stop": b, "kind": k} for a, b, k in sorted(spans, key=lambda s: (s[0], ORDER[s[2]]))])
            yield batch.append_column(into, pa.array(out, kind))

    return docs.mapInArrow(mark, f"{docs.schema.simpleString()[7:-1]},{into}:array<struct<start:int,stop:int,kind:string>>")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts of the fixed kinds, their digest, and all spans as kind:start:end."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_spans(docs).drop("text")
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')"
    fixed = "filter(found, s -> s.kind IN ('email', 'ip', 'card', 'phone'))"
    return found.select(
        "doc_id",
        *(F.expr(f"cast(size(filter(found, s -> s.kind = '{k}')) AS bigint)").alias(f"n_{k}") for k in KINDS),
        F.sha2(F.expr(joined.format(fixed)), 256).alias("base_sha256"),
        F.expr(joined.format("found")).alias("spans"),
        *(F.expr(f"cast(size(filter(found, s -> s.kind = '{k}')) AS bigint)").alias(f"n_{k}") for k in EXTRA_KINDS),
        F.size("found").cast("bigint").alias("n_spans"),
    )

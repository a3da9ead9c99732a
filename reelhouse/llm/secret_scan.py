"""Credentials left in text, found by how they are assigned.

Text is read as source or configuration code: literals are paired with the
names they are assigned to, names that refer to other names take over their
values, and a literal is scored by how sensitive its name is and how random it
looks. Plain patterns for common credential forms run beside this.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.arrays import slices

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGN_LENGTH = 12

# A name (quoted or not, dotted or indexed), an assignment sign, and a quoted
# literal, a bare value or another name. Covers code, JSON, YAML, INI, shell.
PAIR = re.compile(
    r"""(?<![\w.-])[-.0-9]*+(?P<name>[A-Za-z_][\w.-]*+)["'\]]{0,2}[ \t]*+(?P<sign>:=|=>|=(?!=)|:(?!:|//))[ \t]*
        (?:(?P<quote>["'`])(?P<literal>(?:(?!(?P=quote))[^\\\n]|\\.)*)(?P=quote)|\$?\{?(?P<bare>[^\s"'`,;(){}\[\]]+))""",
    re.ASCII | re.VERBOSE,
)
# Literals over several lines: triple-quoted strings and YAML block values.
TRIPLE = re.compile(
    r"""(?<![\w.-])(?P<name>[A-Za-z_][\w.-]*+)["'\]]{0,2}[ \t]*(?::=|=>|=|:)[ \t]*[A-Za-z]{0,2}(?P<quote>"{3}|'{3})(?P<literal>.*?)(?P=quote)""",
    re.ASCII | re.DOTALL,
)
BLOCK = re.compile(
    r"""^(?P<indent>[ ]*+)(?:-[ ]++)?["']?(?P<name>[A-Za-z_][\w.-]*+)["']?[ ]*:[ ]*(?P<quote>[|>])[-+0-9]*[ \t]*\r?\n
        (?P<literal>(?:(?P=indent)[ ]++[^\s][^\n]*+(?:\n|\Z)|[ \t\r]*+\n)+)""",
    re.ASCII | re.MULTILINE | re.VERBOSE,
)
# Private keys in their usual armour, whatever they are assigned to.
ARMOUR = re.compile(r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY-----(?:[^-]|-(?!----))*+-----END (?:[A-Z0-9]+ )*PRIVATE KEY-----")
# Weights of the words of a name, or of two in a row; a name scores the highest.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "pass": 0.7, "secret": 1.0, "token": 0.9, "apikey": 1.0, "credential": 0.9,
    "credentials": 0.9, "private": 0.6, "auth": 0.6, "signature": 0.5, "salt": 0.5, "key": 0.5,
    "privatekey": 0.9, "secretkey": 1.0, "accesskey": 0.8, "accountkey": 0.8, "encryptionkey": 0.8, "signingkey": 0.8,
}
# Values that stand for a secret without being one.
PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|\.+|<.*>|\$\{.*\}|%\(.*\)s|none|null|true|false|changeme|example.*|your[_-].*|.*placeholder.*|todo)$")
THRESHOLD = 0.75
SHORTEST = 8
# Literals with white space count under names of at least this weight, if they
# hold more than words and the signs of a sentence.
STRONG = 0.9
NOT_PROSE = re.compile(r"\d|[^\w\s.,:;!?'-]|[a-z][A-Z]")
# Under names that often hold plain values too (key, auth), only literals that
# look generated count: long, and with many changes between kinds of signs.
GENERATED_LENGTH = 16
CHANGE = re.compile(r"[a-z](?=[A-Z])|[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")


def name_score(name: str) -> float:
    """How sensitive the words of a name are: 0 to 1."""
    parts = [p.lower() for p in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)]
    return max((SENSITIVE.get(p, 0.0) for p in [*parts, *map("".join, pairwise(parts))]), default=0.0)


def randomness(literal: str) -> float:
    """Bits of entropy a sign, against what random text of its length has."""
    n = len(literal)
    if n < 2:
        return 0.0
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    return min(1.0, entropy / min(math.log2(n), 4.5))


def looks_generated(literal: str) -> bool:
    """Whether a literal is long and mixed enough to be a key, not a word."""
    plain = re.sub(r"[\W_]", "", literal)
    return len(plain) >= GENERATED_LENGTH and randomness(plain) >= 0.7 and 5 * len(CHANGE.findall(plain)) >= len(plain)


def _pairs(text: str) -> Iterator[re.Match]:
    """Assignments, first those within a line: only lines with a sign are read."""
    at = 0
    for line in text.split("\n"):
        if "=" in line or ":" in line:
            yield from PAIR.finditer(text, at, at + len(line))
        at += len(line) + 1
    if '"""' in text or "'''" in text:
        yield from TRIPLE.finditer(text)
    if "|" in text or ">" in text:
        yield from BLOCK.finditer(text)


def literal_spans(text: str) -> list[tuple[int, int]]:
    """Literals that a sensitive name is assigned, directly or through other
    names. Two thirds of the score come from the name, one from the literal;
    one that looks generated needs no more than a name of some weight."""
    values: dict[str, tuple[int, int]] = {}
    aliases: list[tuple[str, str]] = []
    sensitive: dict[str, float] = {}
    pairs = list(_pairs(text))
    assigned = {m["name"] for m in pairs}
    for m in pairs:
        name, group = m["name"], "literal" if m["quote"] else "bare"
        sensitive[name] = max(sensitive.get(name, 0.0), name_score(name))
        # A bare value is a reference if the text assigns that name, or if it
        # has no digits and so may be a name from elsewhere.
        if group == "bare" and (m["bare"] in assigned or re.fullmatch(r"[A-Za-z_][A-Za-z_.]*", m["bare"])):
            aliases.append((name, m["bare"]))
            continue
        start, end = m.end(group) - len(m[group].lstrip()), m.start(group) + len(m[group].rstrip())
        if end - start >= SHORTEST and not PLACEHOLDER.match(m[group]):
            values[name if name not in values else f"{name}\0{start}"] = start, end
            sensitive.setdefault(f"{name}\0{start}", sensitive[name])
    # A constant is as sensitive as the most sensitive name it is passed to.
    waiting = {}
    for target, source in aliases:
        waiting.setdefault(target, []).append(source)
    todo = [n for n in waiting if sensitive.get(n)]
    while todo:
        target = todo.pop()
        for source in waiting.get(target, ()):
            if sensitive.get(source, 0.0) < sensitive[target]:
                sensitive[source] = sensitive[target]
                todo.append(source)
    found = [m.span() for m in ARMOUR.finditer(text)]
    for name, (start, end) in values.items():
        weight = max(sensitive.get(name, 0.0), sensitive.get(name.split("\0")[0], 0.0))
        literal = text[start:end]
        likely = (2 * weight + randomness(literal)) / 3 >= THRESHOLD or looks_generated(literal)
        if re.search(r"\s", literal):
            likely = likely and weight >= STRONG and NOT_PROSE.search(literal)
        if weight and likely and re.search(r"\d|[^\w]|[a-z][A-Z]", literal):
            found.append((start, end))
    outer, last = [], 0
    for start, end in sorted(found, key=lambda s: (s[0], -s[1])):
        if end > last:  # else it lies within another literal
            outer.append((start, end))
            last = end
    return outer


def secret_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret in code points, by start and kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= ASSIGN_LENGTH]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text or "-----BEGIN " in text:
        found += [(start, 3, end) for start, end in literal_spans(text)]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``secrets``, an array of (kind, start, end), of every row.

    Offsets count code points, ends are exclusive. Kinds: assign (a sensitive
    word and its value), access (access key ids), hex (long hexadecimal runs)
    and literal (values assigned to sensitive names). A null text counts as
    empty and has none. Other columns are ignored. No shuffle.
    """
    rows = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("_text"))
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lo, hi in slices(batch.column(1)):
                for text in batch.column(1).slice(lo, hi - lo).to_pylist():
                    found.append([{"kind": k, "start": s, "end": e} for s, k, e in secret_spans(text or "")])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, arrow)], names=[id_column, "secrets"])

    return rows.mapInArrow(scan, T.StructType([rows.schema[0], T.StructField("secrets", T.ArrayType(span))]))


def redact(text: str, mark: str = "[secret]") -> str:
    """``text`` with every secret replaced; of an assignment the name stays."""
    spans = []
    for start, kind, end in secret_spans(text):
        spans.append((ASSIGN.match(text, start).start(2) if kind == "assign" else start, end))
    out, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the secrets in its texts replaced by ``[secret]``. Rows,
    columns and null texts stay as they are."""
    names, at = docs.columns, docs.columns.index(text_column)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at)
            new = pa.array([t if t is None else redact(t) for lo, hi in slices(texts) for t in texts.slice(lo, hi - lo).to_pylist()], texts.type)
            yield pa.RecordBatch.from_arrays([new if k == at else c for k, c in enumerate(batch.columns)], names=names)

    return docs.mapInArrow(clean, docs.schema)


def secrets_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: secrets by kind, a digest of those found by pattern, and
    all spans as text."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))

    def of(*kinds: str):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def listed(*kinds: str):
        return F.array_join(F.transform(of(*kinds), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(listed(*KINDS[:3]), 256).alias("base_sha256"), listed(*KINDS).alias("spans"))

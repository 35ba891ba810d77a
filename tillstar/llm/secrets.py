"""Secrets in texts: known forms, and literals assigned to names that ask for secrecy.

Source code and configuration are lexed into pairs of a name and a literal, whatever
the syntax: ``name = "x"``, ``name: x``, ``"name" => 'x'``. A value that is itself a name
passes on the literal which that name got in the same text. Literals are then scored by
how sensitive the names are that they reach.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.texts import bound_batches
from tillstar.sources.tables import read_table

#: Kinds of secrets with a form of their own: pattern, group that must be long enough, its length.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}
#: A name, an assignment sign and a value: quoted, or up to white space or a separator.
#: Only a quoted key block may have line breaks.
PAIR = re.compile(r"""(?<![\w.$-])([A-Za-z_$][\w.$-]*+)["'\]]?+[ \t]*+(?:=>|:=|=(?!=)|:(?![:/]))[ \t]*+"""
                  r"""(?:"((?:-----BEGIN [^"]*?-----END )?+[^"\n]*+)"|'((?:-----BEGIN [^']*?-----END )?+[^'\n]*+)'|([^\s"'`,;(){}\[\]<>|]++))""")
NAME = re.compile(r"\$?\{?([A-Za-z_][\w.-]*+)\}?")
#: How the block of a private key begins; it has spaces, unlike other secrets.
KEY_BLOCK = re.compile("-----BEGIN [A-Z0-9 ]*PRIVATE KEY")
#: Words of names and how strongly they say that the value must stay secret. Those of 3 also
#: count inside longer words (dbpassword), the others alone or run together (authtoken).
SENSITIVE = {"password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "credential": 3, "private": 2,
             "token": 2, "apikey": 3, "auth": 1, "key": 1, "salt": 1, "signature": 1, "access": 1}
NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
RUN_TOGETHER = re.compile(f"(?:api|client|user|{'|'.join(SENSITIVE)})++s?")
#: Score from which on a literal counts as a secret.
LEAST_SCORE = 4
SPANS = "doc_id long, spans array<struct<kind: string, start: int, stop: int>>"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, stop) of all secrets, in characters, by start and kind."""
    spans = [(kind, *m.span()) for kind, (pattern, group, least) in FORMS.items()
             for m in pattern.finditer(text) if len(m[group]) >= least]
    order = [*FORMS, "literal"]
    return sorted(spans + [("literal", *x) for x in sensitive_literals(text)],
                  key=lambda x: (x[1], order.index(x[0]), x[2]))


def sensitive_literals(text: str) -> set[tuple[int, int]]:
    """Spans of the literals whose names and own looks make a secret likely."""
    literal: dict[str, tuple[str, int, int] | None] = {}
    found = set()
    own: dict[tuple[int, int], int] = {}  # scores of literals, as a long literal may reach many names
    for m in PAIR.finditer(text):
        group = m.lastindex
        value = m[group], *m.span(group)
        name = NAME.fullmatch(value[0]) if group == 4 else None
        if name and name[1] in literal:
            value = literal[name[1]]  # a constant that was set before
        literal[m[1]] = value
        if (score := name_score(m[1])) > 0:
            if value[1:] not in own:
                own[value[1:]] = literal_score(value[0])
            if score + own[value[1:]] >= LEAST_SCORE:
                found.add(value[1:])
    return found


def name_score(name: str) -> int:
    """How sensitive a name is, by the words that signs and capitals divide it into."""
    words = [w.lower() for w in NAME_WORD.findall(name)]
    whole = "".join(words)
    known = {w for w in words if RUN_TOGETHER.fullmatch(w)}
    return max((score for part, score in SENSITIVE.items()
                if (part in whole if score == 3 else any(part in w for w in known))), default=-9)


def literal_score(value: str) -> int:
    """Long, mixed and irregular values look like secrets; words and numbers don't."""
    if len(value) < 8 or " " in value and not KEY_BLOCK.match(value):
        return -9
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^a-zA-Z0-9]"))
    bits = -sum(n / len(value) * log2(n / len(value)) for n in Counter(value).values())
    return (kinds > 1) + (kinds > 2) + (bits > 3) - 3 * (bits < 2)


def secret_spans(docs: DataFrame) -> DataFrame:
    """doc_id and the ``spans`` of all secrets of every row of ``docs``, see find_secrets.

    NULL and empty texts have none. Each row is judged by itself, also those without
    doc_id or with one that repeats; further columns are not read.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "stop"), x)) for x in find_secrets(text.as_py() or "")]
                     for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return bound_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, SPANS)


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda x: x.kind == kind


def secret_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the number of secrets of each known form, a digest of those,
    and all spans as text (kind:start:stop, comma-joined)."""
    as_text = F.transform("spans", lambda x: F.concat_ws(":", x.kind, x.start, x.stop))
    known = F.filter("spans", lambda x: x.kind != "literal")
    count = {k: F.size(F.filter("spans", _is(k))).cast("long").alias(f"n_{k}") for k in FORMS}
    return secret_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id", *count.values(), F.sha2(F.array_join(F.transform(
            known, lambda x: F.concat_ws(":", x.kind, x.start, x.stop)), ","), 256).alias("base_sha256"),
        F.array_join(as_text, ",").alias("spans"))

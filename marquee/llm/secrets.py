"""Secret scans of texts: credential patterns, and literals assigned to sensitive names.

Patterns find what looks like a credential wherever it stands.  Beside them,
the scan reads assignments in source code and configuration (``name = "literal"``,
``name: literal``, ``"name": "literal"``, ``<name>literal</name>``), follows constants
that are assigned on by name, and scores each literal by the names that it ends up in.
Literals are read as a language reads them: with escaped quotes, over several lines in
triple quotes and indented blocks, and joined from several strings.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Credential patterns in the order in which spans of one start are listed, each
# with the least length of its group 1 (what is secret in it).
PATTERNS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 8),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]{32,})"), 32),
}
KINDS = (*PATTERNS, "named")

OPERATOR = re.compile(r"[:=]")
NAME = re.compile(r"""([A-Za-z_$][\w$.\-]*)["'\]]?[ \t]*\Z""", re.ASCII)
TYPED_NAME = re.compile(r"([A-Za-z_]\w*)[ \t]*:[ \t]*[A-Za-z_][\w.\[\]|, ]*\Z", re.ASCII)  # ``name: type`` before a ``=``
ELEMENT = re.compile(r"""<([A-Za-z_][\w.:-]*)(?:\s+(?:name|key)\s*=\s*["']([^"'<>]*)["'])?(?:\s[^<>]*)?>\s*+
    (?:<!\[CDATA\[([^\]]*+)\]\]>\s*+|([^<]++))</\1\s*>""", re.ASCII | re.VERBOSE)

COMMENT = r"(?:/\*(?:[^*]|\*(?!/)){0,500}+\*/)"
OPENING = re.compile(rf"[=>]?(?:[ \t]|{COMMENT})*+(\(\s*+)?")
STRING = re.compile(r"""[A-Za-z@$]{0,2}(?:\"{3}((?:[^\\]|\\.)*?)\"{3}|'{3}((?:[^\\]|\\.)*?)'{3}
    |"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|`((?:[^`\\\n]|\\.)*+)`|"([^"\n]*)"|'([^'\n]*)')""", re.DOTALL | re.VERBOSE)
BLOCK = re.compile(r"[|>][+\-1-9]{0,2}[ \t]*(?:\#[^\n]*)?\n(?:[ \t]*\n)*+([ \t]++)(\S[^\n]*(?:\n+\1[^\n]*)*)")
BARE = re.compile(r"""[^\s"',;(){}\[\]<>]+""")
# What may stand between strings that are joined: a sign or the line's continuation; in brackets also line ends and comments.
JOINED = re.compile(r"\s*(?:\+|&|\.{1,2})\s*|[ \t]*\\\r?\n\s*|[ \t]*")
JOINED_IN_BRACKETS = re.compile(rf"(?:\s|{COMMENT}|(?:\#|//)[^\n]*\n|[+&.])*+")
PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")

# How much a part of a name speaks for a secret in its literal.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.8,
             "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "bearer": 0.8, "auth": 0.6, "private": 0.5,
             "access": 0.4, "api": 0.4, "key": 0.5, "signing": 0.5, "encryption": 0.5}
LONGEST_NAME = 120
STRONG = 0.8  # least score of a name whose literals may hold spaces

# Literals of nothing but ${NAME}, $NAME, $(command), %s, %(name)s, %NAME%, <name>, {name} or {{name}}.
PLACEHOLDERS = re.compile(r"""(?:(?:\$\{[^{}]*\}|\$[A-Z]+(?:_[A-Z0-9]+)*(?![\w$])|\$\(.+\)|%\([\w.]+\)[sdr]|%[A-Z_]+%|%[sdr](?!\w)
    |<[A-Za-z][\w\x20.-]*>|\{\{[^{}]*\}\}|\{[\w.]*\})[^\w$%<{]*+)++""", re.ASCII | re.VERBOSE)

FINDINGS = "array<struct<kind:string,start:int,end:int,secret_start:int,secret_end:int,score:double>>"


def name_score(name: str) -> float:
    """How sensitive a name is, 0 to 1; parts such as ``private`` and ``key`` add up."""
    return min(1.0, sum(SENSITIVE.get(p.lower(), 0.0) for p in set(PART.findall(name))))


def literal_score(literal: str) -> float:
    """How much a literal looks like a made-up string rather than a word or a placeholder, 0 to 1."""
    if len(literal) < 8 or PLACEHOLDERS.fullmatch(literal):
        return 0.0
    kinds = sum(any(f(c) for c in literal) for f in (str.isdigit, str.islower, str.isupper))
    return min(1.0, len(set(literal)) / 10) * (0.4 + 0.3 * min(kinds, 3) - 0.1 * literal.isalpha())


def _value(text: str, at: int, run: int) -> tuple[list[tuple[int, int]], bool] | None:
    """The value assigned at a position: the spans of its parts, and whether it is a bare word.

    Joined strings are the parts of one value.  ``run`` is the end of the last bare word,
    which may hold this one.
    """
    opening = OPENING.match(text, at)
    if block := BLOCK.match(text, opening.end()):
        line = text.rfind("\n", 0, at) + 1
        if len(block[1]) > len(text[line:at]) - len(text[line:at].lstrip()):
            return [block.span(2)], False
    between = JOINED_IN_BRACKETS if opening[1] else JOINED
    piece, parts = STRING.match(text, opening.end()), []
    while piece:
        parts.append(piece.span(piece.lastindex))
        piece = STRING.match(text, between.match(text, piece.end()).end())
    if parts:
        return parts, False
    if opening.end() < run:
        return [(opening.end(), run)], True
    bare = None if opening[1] else BARE.match(text, opening.end())
    return bare and ([bare.span()], True)


def assignments(text: str) -> Iterator[tuple[list[str], list[tuple[int, int]], bool]]:
    """Names and value (as ``_value`` has it) of each assignment and each element with a text."""
    run = 0
    for op in OPERATOR.finditer(text):
        before = max(0, op.start() - LONGEST_NAME), op.start()
        name = NAME.search(text, *before)
        value = name and _value(text, op.end(), run)
        if value:
            parts, bare = value
            run = parts[0][1] if bare else run
            typed = TYPED_NAME.search(text, *before) if op[0] == "=" else None
            yield [name[1], typed[1]] if typed else [name[1]], parts, bare
    for element in ELEMENT.finditer(text):
        yield [element[2] or element[1]], [element.span(4 if element[3] is None else 3)], False


def named_literals(text: str, least: float = 0.5) -> Iterator[tuple[int, int, float]]:
    """Literals (start, end, score) that reach a sensitive name, directly or through constants."""
    defined: dict[str, list[tuple[int, int]]] = {}
    best: dict[tuple[int, int], float] = {}
    covered = 0  # end of the last bare word found; what is assigned inside it is part of it
    for names, parts, bare in assignments(text):
        if bare and parts[0][1] - parts[0][0] <= LONGEST_NAME:
            constant = defined.get(text[slice(*parts[0])])
            parts, bare = constant or parts, constant is None
        defined.update(dict.fromkeys(names, parts))
        score = max(map(name_score, names))
        if score >= least and not (bare and parts[0][0] < covered):
            literal, span = "".join(text[a:b] for a, b in parts), (parts[0][0], parts[-1][1])
            score *= literal_score(literal) if score >= STRONG or " " not in literal else 0.0
            if score >= least:
                best[span] = max(score, best.get(span, 0.0))
                covered = span[1] if bare else covered
    return ((a, b, s) for (a, b), s in best.items())


def find_secrets(text: str) -> list[tuple[str, int, int, int, int, float]]:
    """All findings in a text by start, then kind; offsets count code points, ends are exclusive."""
    found = []
    for kind, (pattern, least) in PATTERNS.items():
        found += [(kind, m.start(), m.end(), m.start(1), m.end(1), 1.0)
                  for m in pattern.finditer(text) if m.end(1) - m.start(1) >= least]
    known = sorted(f[3:5] for f in found)
    starts, reach = [a for a, _ in known], [0, *accumulate((b for _, b in known), max)]
    found += [("named", a, b, a, b, s) for a, b, s in named_literals(text)
              if reach[bisect_right(starts, a)] < b]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def redact(text: str, found: list[tuple], mark: str) -> str:
    """The text with each secret, and secrets that overlap as one, replaced by ``mark``."""
    out, done = [], 0
    for a, b in sorted(f[3:5] for f in found):
        if a >= done:
            out += [text[done:a], mark]
        done = max(done, b)
    return "".join([*out, text[done:]])


def _scan(batches: Iterator[pa.RecordBatch], text: str, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    names = ["kind", "start", "end", "secret_start", "secret_end", "score"]
    for batch in batches:
        rows = [[dict(zip(names, f)) for f in find_secrets(t.as_py() or "")] for t in batch.column(text)]
        yield pa.RecordBatch.from_arrays([*batch.drop_columns(text).columns, pa.array(rows, kind)],
                                         names=[*(c for c in batch.schema.names if c != text), "findings"])


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id and ``findings``: each with its kind, span, secret span and score.

    Offsets count code points of the whole text.  A null or empty text has no
    findings.  Repeated rows are scanned each; other columns are ignored.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    found = T._parse_datatype_string(FINDINGS)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("findings", found)])
    return rows.mapInArrow(partial(_scan, text="text", kind=to_arrow_type(found)), schema)


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The documents with their secrets replaced by ``mark``; all else stays, null texts too."""
    @F.pandas_udf("string")
    def clean(texts):
        return texts.map(lambda t: redact(t, find_secrets(t), mark), na_action="ignore")

    return docs.withColumn(text, clean(F.col(text)))


def span_list(findings: Column) -> Column:
    """Findings as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def count_of(findings: str, kind: str) -> Column:
    """Number of findings of a kind."""
    return F.size(F.filter(findings, lambda f: f["kind"] == kind)).cast("long")

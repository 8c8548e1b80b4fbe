"""Personal data in free text: fixed patterns, and a skip-chain random field beside them.

Patterns find well-formed e-mail addresses, IP addresses, card and phone numbers.
The field labels the words around digits, @, = and : signs and names of credentials,
and their repeats: each word by its look and its neighbours, and words that repeat or resemble each other in a document pull
one another to the same label. It finds what the patterns miss, such as a phone
number repeated without its country code, or a password.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.common import read_table

KINDS = ["email", "ip", "card", "phone", "secret"]
LABELS = len(KINDS) + 1  # the last one: nothing personal
Span = tuple[int, int, int]  # start, kind, end; code points, end exclusive

# Quantifiers are possessive where no match can end sooner, so long digit runs cost linear time.
MARK = re.compile(r"[0-9@]")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Known credentials, also to learn from; the field labels others by their look.
SECRET = re.compile(r"""(?:password|token|secret|api_key)[\x20]?=[\x20]?"?([^\s"]{8,})"?|(AKIA[0-9A-Z]{16})""")
# Where a credential may stand near.
CUE = re.compile(r"[=:]|passw|passphrase|pwd|secret|token|credential|(?:api|access)[_-]?key", re.IGNORECASE)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
REACH = 2  # words taken on either side of one with a digit, @ or cue
FEATURES = 1 << 13
TRAIN_DOCS = 20_000
TRAIN_NODES = 40_000
SURE = 0.9
TEXTS_AT_ONCE = 64  # messages between words take about 1 KB a word


def _passes_luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the four fixed patterns, by start and kind."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and LOCAL_PART.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            last = domain.end()
            found.append((start, 0, last))
        at = text.find("@", max(at + 1, last))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _shape(word: str) -> str:
    return re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", lambda m: f"0{min(len(m[0]), 9)}", word))[:24]


def _value(word: str) -> str:
    """The letters and digits after the first = or :, or of the whole word."""
    return re.sub(r"\W", "", re.split("[=:]", word.lower(), maxsplit=1)[-1])


@dataclass
class Nodes:
    """Words of some texts as nodes of one graph."""

    owner: list[int]  # which text
    spans: list[tuple[int, int]]
    features: list[list[int]]
    chain: list[tuple[int, int]]
    skip: list[tuple[int, int]]


def build_nodes(texts: list[str]) -> Nodes:
    """Nodes for words near a digit, @ or cue, linked to the next word and to their next likeness.

    Every repeat of a word near a cue is a node too.
    """
    g = Nodes([], [], [], [], [])
    for t, text in enumerate(texts):
        if not MARK.search(text) and not CUE.search(text):
            continue
        words = [m.span() for m in WORD.finditer(text)]
        marked = [k for k, (a, b) in enumerate(words) if MARK.search(text, a, b)]
        cues = [k for k, (a, b) in enumerate(words) if CUE.search(text, a, b)]
        near, beside = ({j for k in some for j in range(max(0, k - REACH), min(len(words), k + REACH + 1))} for some in (marked, cues))
        values = [_value(text[a:b]) for a, b in words] if beside else []
        sought = {values[k] for k in beside} - {""}
        repeats = {k for k, value in enumerate(values) if value in sought}
        wanted = sorted(near | beside | repeats)
        seen: dict[str, int] = {}
        linked, previous = repeats.union(marked), -2
        for k in wanted:
            word = text[slice(*words[k])]
            before = text[slice(*words[k - 1])] if k else ""
            after = text[slice(*words[k + 1])] if k + 1 < len(words) else ""
            names = (f"s{_shape(word)}", f"w{re.split('[=:]', word.lower())[0][:20]}", f"b{before.lower()[-20:]}",
                     f"p{_shape(before)}", f"n{_shape(after)}", f"4{word[:4]} {len(word) // 4}")
            node = len(g.owner)
            g.owner.append(t)
            g.spans.append(words[k])
            g.features.append([zlib.crc32(n.encode()) % FEATURES for n in names])
            if previous == k - 1:
                g.chain.append((node - 1, node))
            previous = k
            if k in linked:  # the same characters, or the same last seven digits
                digits = re.sub("[^0-9]", "", word)
                for likeness in {re.sub(r"\W", "", word.lower()), _value(word), digits[-7:] if len(digits) >= 7 else ""} - {""}:
                    if likeness in seen and seen[likeness] != node:
                        g.skip.append((seen[likeness], node))
                    seen[likeness] = node
    return g


def known_secrets(g: Nodes, texts: list[str]) -> list[int]:
    """Nodes that hold a known credential, and the repeats of it."""
    spans = [[m.span(m.lastindex) for m in SECRET.finditer(text)] for text in texts]
    values = [{_value(text[a:b]) for a, b in some} - {""} for text, some in zip(texts, spans)]
    return [node for node, (t, (start, end)) in enumerate(zip(g.owner, g.spans)) if spans[t] and (
        any(a < end and start < b for a, b in spans[t]) or _value(texts[t][start:end]) in values[t])]


@dataclass
class Field:
    """Weights of the random field: by feature, for neighbours, and for like words."""

    look: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def probabilities(self, g: Nodes, secrets: list[int], rounds: int = 10) -> np.ndarray:
        """Label probabilities of each node by loopy belief propagation; ``secrets`` are known to be some."""
        own = self.look[np.array(g.features)].sum(1)
        own[secrets, KINDS.index("secret")] += 50
        edges = np.array(g.chain + g.skip, dtype=np.int64).reshape(-1, 2)
        weight = np.concatenate([np.broadcast_to(w, (n, LABELS, LABELS)) for w, n in (
            (self.chain, len(g.chain)), (self.skip, len(g.skip)))])
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        weight = np.concatenate([weight, weight.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(edges))
        sent = np.zeros((len(source), LABELS))
        belief = own
        for _ in range(rounds if len(source) else 0):
            new = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + weight, axis=1)
            sent = 0.5 * sent + 0.5 * (new - np.logaddexp.reduce(new, axis=1, keepdims=True))
            belief = own.copy()
            np.add.at(belief, target, sent)
        return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))


def fit_field(features: np.ndarray, labels: np.ndarray, chain: np.ndarray, skip: np.ndarray, steps: int = 80) -> Field:
    """Weights that best predict each node's label from its look and its neighbours' labels."""
    truth = np.eye(LABELS)[labels]
    field = Field(np.zeros((FEATURES, LABELS)), np.zeros((LABELS, LABELS)), np.zeros((LABELS, LABELS)))
    weights = [field.look, field.chain, field.skip]
    history = [np.full_like(w, 1e-6) for w in weights]
    for _ in range(steps):
        score = field.look[features].sum(1)
        for edges, w in ((chain, field.chain), (skip, field.skip)):
            np.add.at(score, edges[:, 1], w[labels[edges[:, 0]]])
            np.add.at(score, edges[:, 0], w.T[labels[edges[:, 1]]])
        error = np.exp(score - np.logaddexp.reduce(score, axis=1, keepdims=True)) - truth
        slopes = [np.zeros_like(w) for w in weights]
        for column in features.T:
            np.add.at(slopes[0], column, error)
        for edges, slope in ((chain, slopes[1]), (skip, slopes[2])):
            np.add.at(slope, labels[edges[:, 0]], error[edges[:, 1]])
            np.add.at(slope.T, labels[edges[:, 1]], error[edges[:, 0]])
        for w, slope, past in zip(weights, slopes, history):
            slope += 0.01 * w
            past += slope ** 2
            w -= 0.5 * slope / np.sqrt(past)
    return field


def train_field(docs: DataFrame, text: str = "text", ident: str = "doc_id", train_docs: int = TRAIN_DOCS) -> Field | None:
    """Learn from what the patterns find in at most ``train_docs`` documents.

    Documents are chosen by a hash of their id. None if they hold no digits, @ or cues.
    """
    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                source = value.as_py() or ""
                g = build_nodes([source])
                if g.owner:
                    known, secrets = pattern_spans(source), set(known_secrets(g, [source]))
                    labels = [next((k for a, k, b in known if a < end and start < b), 4 if node in secrets else LABELS - 1)
                              for node, (start, end) in enumerate(g.spans)]
                    yield pa.record_batch([pa.array([x], pa.list_(pa.int32())) for x in (
                        sum(g.features, []), labels, [i for e in g.chain for i in e], [i for e in g.skip for i in e])],
                        names=["features", "labels", "chain", "skip"])

    sample = docs.select(F.col(ident).alias("_id")).orderBy(F.xxhash64("_id"), "_id").limit(train_docs)
    rows = docs.join(F.broadcast(sample.distinct()), docs[ident] == F.col("_id"), "left_semi").select(text) \
        .mapInArrow(examples, "features array<int>, labels array<int>, chain array<int>, skip array<int>")
    parts: list[list[np.ndarray]] = [[], [], [], []]
    nodes = 0
    for row in rows.where(F.size("labels") <= TRAIN_NODES // 4).limit(TRAIN_NODES // 5).toLocalIterator():
        if nodes + len(row["labels"]) > TRAIN_NODES:
            break
        for part, name, shift in zip(parts, ("features", "labels", "chain", "skip"), (0, 0, nodes, nodes)):
            part.append(np.array(row[name], np.int64) + shift)
        nodes += len(row["labels"])
    if not nodes:
        return None
    features, labels, chain, skip = map(np.concatenate, parts)
    return fit_field(features.reshape(nodes, -1), labels, chain.reshape(-1, 2), skip.reshape(-1, 2))


def find_spans(texts: list[str], field: Field | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the pattern spans, and those the field adds outside them."""
    return [spans for at in range(0, len(texts), TEXTS_AT_ONCE) for spans in _label(texts[at:at + TEXTS_AT_ONCE], field)]


def _label(texts: list[str], field: Field | None) -> list[tuple[list[Span], list[Span]]]:
    found: list[tuple[list[Span], list[Span]]] = [(pattern_spans(t) if MARK.search(t) else [], []) for t in texts]
    g = build_nodes(texts) if field else None
    if not g or not g.owner:
        return found
    chance = field.probabilities(g, known_secrets(g, texts))
    adjacent = set(g.chain)
    labels = np.where(chance.max(1) >= SURE, chance.argmax(1), LABELS - 1).tolist()
    open_at = -2
    for node, (t, kind, (start, end)) in enumerate(zip(g.owner, labels, g.spans)):
        if kind == LABELS - 1 or any(a < end and start < b for a, _, b in found[t][0]):
            continue
        added, word = found[t][1], texts[t][start:end]
        start, end = start + len(word) - len(word.lstrip("\"'(,;")), end - len(word) + len(word.rstrip("\"'),;."))
        if open_at == node - 1 and (node - 1, node) in adjacent and added and added[-1][1] == kind and labels[node - 1] == kind:
            added[-1] = (added[-1][0], kind, end)
        elif start < end:
            added.append((start, kind, end))
        open_at = node
    return found


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


def personal_data(docs: DataFrame, field: Field | None, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """Spans of every whole text, one row per row: doc_id, counts, patterns, spans.

    ``patterns`` and ``spans`` list kind:start:end by start; a text without personal
    data, null or empty has empty lists.
    """
    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, patterns string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for base, added in find_spans([t or "" for t in texts], field):
            kinds = [k for _, k, _ in base]
            rows.append((*(kinds.count(k) for k in range(4)), _written(base), _written(base + added)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "patterns", "spans"])

    return docs.select(F.col(ident).alias("doc_id"), find(text).alias("found")).select("doc_id", "found.*")


def redacted(text: str | Column, field: Field | None) -> Column:
    """The text with each span replaced by its kind, such as <EMAIL>; null stays null."""
    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        out = []
        for source, (base, added) in zip(texts, find_spans([t or "" for t in texts], field)):
            parts, at = [], 0
            for start, kind, end in sorted(base + added):
                if start >= at:
                    parts += [source[at:start], f"<{KINDS[kind].upper()}>"]
                at = max(at, end)
            out.append("".join(parts) + source[at:] if parts else source)
        return pd.Series(out, dtype=object)

    return redact(text)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, with a digest of the pattern spans."""
    docs = read_table(spark, folder, "documents")
    found = personal_data(docs, train_field(docs))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2("patterns", 256).alias("base_sha256"), "spans")

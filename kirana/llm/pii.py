"""Personal data in text: weak labelers vote on spans, and a classifier learns from their votes."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.shared import map_batches, read_table, small_batches, stored

#: Kinds of spans in their order at the same start; the first four have a fixed base rule.
KINDS = ("email", "ip", "card", "phone", "secret")
SPAN = "array<struct<kind: int, start: int, end: int, base: boolean, pattern: int>>"

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

# looser forms, which count only if the classifier accepts them
WRITTEN_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}"
                           r"(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}){1,4}")
LOCAL_PHONE = re.compile(r"(?<![0-9+().-])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])")
SECRET = re.compile(r"(?:password|passwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?([^\s\"']{8,200})"
                    r"|\b((?:AKIA|ghp_|sk-|xox[bp]-)[A-Za-z0-9_-]{12,100})", re.IGNORECASE)
SECRET_HINT = re.compile(r"[=:]|AKIA|ghp_|sk-|xox", re.IGNORECASE)

#: Words before a span that name what follows, in the languages of the corpus.
CUES = frozenset("""account api call card contact contacto correo courriel credit email e-mail fax handy karte
key mail mobile number passwd passwort password phone secret tarjeta tel telefon telefono telephone token""".split())


#: Span lengths between which the classifier tells spans apart, and the number of looks that gives.
LENGTHS = (8, 12, 20)
LOOKS = (len(LENGTHS) + 1) * 3 * 2


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their @ so that long runs without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` by the fixed rules: leftmost per kind, failing matches dropped."""
    found = [(0, a, b) for a, b in _emails(text)]
    if DIGIT.search(text):
        found += [(1, *m.span()) for m in IP.finditer(text) if all(len(n := p.lstrip("0")) < 4 and int(n or 0) < 256 for p in m.groups())]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and _luhn(digits):
                    found.append((2, *m.span()))
        if "+" in text:
            found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return found


def loose_spans(text: str) -> list[tuple[int, int, int]]:
    found = []
    if "(at" in text or "[at" in text:
        found += [(0, *m.span()) for m in WRITTEN_EMAIL.finditer(text)]
    if DIGIT.search(text):
        found += [(3, *m.span()) for m in LOCAL_PHONE.finditer(text)]
    if SECRET_HINT.search(text):
        found += [(4, *m.span(m.lastindex)) for m in SECRET.finditer(text)]
    return found


def look(span: str) -> int:
    """What a span itself looks like, as one number below :data:`LOOKS`: its length, share of digits and variety."""
    digits = sum(c.isdigit() for c in span)
    length = bisect_left(LENGTHS, len(span))
    share = 0 if not digits else 1 if 2 * digits < len(span) else 2
    varied = 2 * len(set(span)) > min(len(span), 20)
    return (length * 3 + share) * 2 + varied


def votes(text: str, kind: int, start: int, end: int, base: bool) -> int:
    """The three labelers' votes (0 no, 1 abstains, 2 yes) with kind, base rule and look, as one number.

    The regex labeler trusts strict forms; the gazetteer knows words that
    announce personal data; the context labeler wants a span that stands
    alone and is not part of a longer number, word or path.
    """
    span = text[start:end]
    digits = sum(c.isdigit() for c in span)
    shape = 2 if base else {0: 1, 3: 2 if digits in (10, 11) else 0, 4: 2 if digits and len(span) - digits > 1 else 0}[kind]
    before = re.split(r"[^\w-]+", text[max(0, start - 24):start].lower())
    named = 2 if any(w in CUES for w in before[-4:]) else 1
    edges = text[max(0, start - 1):start] + text[end:end + 1]
    alone = 0 if any(c.isalnum() or c in "/_#" for c in edges) else 2
    return ((((kind * 2 + base) * 3 + shape) * 3 + named) * 3 + alone) * LOOKS + look(span)


def candidate_spans(text: str) -> list[tuple[int, int, int, bool, int]]:
    """Base spans, and looser ones that touch none of them, by start and kind."""
    fixed = base_spans(text)
    found = [(k, a, b, True, votes(text, k, a, b, True)) for k, a, b in fixed]
    taken = sorted((a, b) for _, a, b in fixed)
    starts, furthest = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
    for k, a, b in loose_spans(text):
        at = bisect_left(starts, b)
        if not at or furthest[at - 1] <= a:
            found.append((k, a, b, False, votes(text, k, a, b, False)))
    return sorted(found, key=lambda s: (s[1], s[0], s[2]))


def accepted_patterns(counts: dict[int, int], steps: int = 50) -> list[int]:
    """Patterns of votes and looks that mark personal data, from how often each pattern occurs.

    Expectation-maximisation estimates each labeler's reliability without
    labels (starting from the majority vote); its probabilities then train a
    logistic classifier on the votes, the kind and the look of a span, which
    decides.  So a span that no labeler is sure of goes with those it looks
    like.
    """
    if not counts:
        return []
    codes = np.array(sorted(counts))
    weight = np.array([counts[c] for c in codes.tolist()], dtype=np.float64)
    voted, seen = np.divmod(codes, LOOKS)
    ballots = np.stack([voted // 9 % 3, voted // 3 % 3, voted % 3], axis=1)
    truth = np.clip(0.5 + (ballots - 1).sum(axis=1) / 6, 0.05, 0.95)
    onehot = np.eye(3)[ballots]
    for _ in range(steps):
        prior = (weight @ truth + 1) / (weight.sum() + 2)
        yes = np.einsum("n,nlv->lv", weight * truth, onehot) + 1
        no = np.einsum("n,nlv->lv", weight * (1 - truth), onehot) + 1
        odds = np.log(yes / yes.sum(axis=1, keepdims=True)) - np.log(no / no.sum(axis=1, keepdims=True))
        truth = 1 / (1 + np.exp(-(np.log(prior / (1 - prior)) + np.einsum("nlv,lv->n", onehot, odds))))
    looks = [np.eye(len(LENGTHS) + 1)[seen // 6], np.eye(3)[seen // 2 % 3], np.eye(2)[seen % 2]]
    inputs = np.concatenate([onehot.reshape(len(codes), -1), np.eye(len(KINDS))[voted // 54], *looks], axis=1)
    share, beta = weight / weight.sum(), np.zeros(inputs.shape[1])
    for _ in range(2000):
        guess = 1 / (1 + np.exp(-inputs @ beta))
        beta += 2 * (inputs.T @ (share * (truth - guess)) - 1e-4 * beta)
    return codes[inputs @ beta >= 0].tolist()


def find_candidates(documents: DataFrame) -> DataFrame:
    """``doc_id, spans``: every document's candidate spans with their votes."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("base", pa.bool_()), ("pattern", pa.int32())]))
        names = ("kind", "start", "end", "base", "pattern")
        for batch in small_batches(batches, "text"):
            spans = [[dict(zip(names, s)) for s in candidate_spans(t or "")] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), find, f"doc_id {kind}, spans {SPAN}")


def fit_patterns(candidates: DataFrame) -> list[int]:
    """Accepted vote patterns of a corpus; the driver sees one count per pattern (a few thousand at most)."""
    counted = candidates.select(F.explode("spans.pattern").alias("pattern")).groupBy("pattern").count()
    return accepted_patterns({r["pattern"]: r["count"] for r in counted.collect()})


def personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, spans`` with the base spans and the accepted looser ones of every document.

    Offsets are code points, ends exclusive.  Null texts count as empty;
    rows with null or repeated ids are searched one by one; other columns
    are ignored.
    """
    candidates = stored(find_candidates(documents), "pii-candidates")
    accepted = F.array(*[F.lit(p) for p in fit_patterns(candidates)]).cast("array<int>")
    return candidates.select("doc_id", F.filter(
        "spans", lambda s: s["base"] | F.array_contains(accepted, s["pattern"])).alias("spans"))


def _written(spans):
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of base spans of each kind, their digest, and all spans as text."""
    found = personal_data(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    kinds = base["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"))


def redact(text: str, accepted: frozenset[int]) -> str:
    """The text with every span of personal data replaced by its kind, as in ``<email>``."""
    out, done = [], 0
    for kind, start, end, base, pattern in candidate_spans(text):
        if end > done and (base or pattern in accepted):
            out += [text[done:start], f"<{KINDS[kind]}>"]  # empty before a span that overlaps the last one
            done = end
    return "".join(out) + text[done:] if out else text


def redact_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """All documents with personal data replaced in their texts; rows and other columns stay."""
    candidates = stored(find_candidates(documents), "pii-candidates")
    accepted = frozenset(fit_patterns(candidates))
    place = documents.columns.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts = [t and redact(t, accepted) for t in batch.column(place).to_pylist()]
            yield batch.set_column(place, "text", pa.array(texts, batch.schema.field(place).type))

    return map_batches(documents, replace, ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema))

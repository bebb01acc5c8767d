"""Secret scans: fixed patterns, widened by the formats learned from what they find.

Labelled credentials form a prefix tree whose statistically compatible states
are merged into a probabilistic automaton. Every run of credential characters,
and every part of it between separators, is then scored: how likely is it under
a learned format compared with plain random choice among the same kinds of
characters?
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.llm.tokens import release_memory, utf8_slices
from galecast.session import ship_library

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "format")
_KEY_WORDS = ("passw", "secret", "token", "apikey", "api_key")
# Every access key and every hex secret lies inside such a run.
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# A run that has a digit, which every credential of a learned format has.
_MIXED_RUN = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z+/_.=-]*+[0-9][A-Za-z0-9+/_.=-]*+")
_SEPARATORS = frozenset("+/_.=-")

# Bounds of the sample that the formats are learned from.
SAMPLE_DOCUMENTS = 2000
SAMPLE_VALUES = 1500


def base_spans(text: str) -> list[tuple[int, int, str, int]]:
    """(start, end, kind, start of the value) of each fixed pattern's matches, in order of start and kind."""
    found = []
    lower = text.lower()
    if any(w in lower for w in _KEY_WORDS):
        found += [(m.start(), m.end(), "assign", m.start(2)) for m in ASSIGN.finditer(text)
                  if m.end() - m.start(2) >= 6]
    for run in _RUN.finditer(text):
        a, b = run.span()
        found += [(m.start(), m.end(), "access", m.start()) for m in ACCESS.finditer(text, a, b)
                  if m.end() - m.start() >= 20]
        found += [(m.start(), m.end(), "hex", m.start()) for m in HEX.finditer(text, a, b)
                  if m.end() - m.start() >= 24]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def symbol(character: str) -> str:
    """Kind of a character: digit, hex or other letter by case, or the mark itself."""
    if character.isdigit():
        return "0"
    if character.isalpha():
        return ("a" if character in "abcdef" else "z") if character.islower() else ("A" if character in "ABCDEF" else "Z")
    return character


# Characters that share a symbol, for the chance of each single one.
_WIDTH = {"0": 10, "a": 6, "z": 20, "A": 6, "Z": 20}


class FormatAutomaton:
    """A probabilistic automaton inferred from strings by merging compatible prefix-tree states.

    Two states are compatible when their frequencies of ending and of each next
    symbol differ by no more than the Hoeffding bound at level ``alpha``, and
    so do those of the states that follow them.
    """

    def __init__(self, values: list[str], alpha: float = 0.05):
        self.count: list[int] = [0]
        self.ends: list[int] = [0]
        self.next: list[dict[str, int]] = [{}]
        self.taken: list[Counter] = [Counter()]
        self.margin = math.sqrt(0.5 * math.log(2 / alpha))
        for value in values:
            state = 0
            for s in map(symbol, value):
                self.count[state] += 1
                self.taken[state][s] += 1
                if s not in self.next[state]:
                    self.next[state][s] = len(self.count)
                    self.count.append(0)
                    self.ends.append(0)
                    self.next.append({})
                    self.taken.append(Counter())
                state = self.next[state][s]
            self.count[state] += 1
            self.ends[state] += 1
        self._merge_states()

    def _differ(self, a: int, n: int, b: int, m: int) -> bool:
        return abs(a / n - b / m) > self.margin * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.count[a], self.count[b]
            if self._differ(self.ends[a], n, self.ends[b], m):
                return False
            for s in self.taken[a].keys() | self.taken[b].keys():
                if self._differ(self.taken[a][s], n, self.taken[b][s], m):
                    return False
                if s in self.next[a] and s in self.next[b]:
                    pairs.append((self.next[a][s], self.next[b][s]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to the states from ``a`` on."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.count[a] += self.count[b]
            self.ends[a] += self.ends[b]
            self.taken[a].update(self.taken[b])
            for s, child in self.next[b].items():
                if s in self.next[a]:
                    pairs.append((self.next[a][s], child))
                else:
                    self.next[a][s] = child

    def _merge_states(self) -> None:
        kept, border = [0], [(0, s) for s in sorted(self.next[0])]
        while border:
            border.sort(key=lambda edge: (-self.count[self.next[edge[0]][edge[1]]], edge))
            state, s = border.pop(0)
            candidate = self.next[state][s]
            into = next((k for k in kept if self._compatible(k, candidate)), None)
            if into is None:
                kept.append(candidate)
            else:
                self.next[state][s] = into
                self._fold(into, candidate)
            inside = set(kept)
            border = [(k, c) for k in kept for c, to in sorted(self.next[k].items()) if to not in inside]

    def score(self, value: str) -> float:
        """Log-likelihood of a value under the format less that under random credential characters, per character."""
        state, total = 0, 0.0
        for c in value:
            s = symbol(c)
            if s not in self.next[state]:
                return -math.inf
            p = self.taken[state][s] / self.count[state]
            total += math.log(p / _WIDTH.get(s, 1)) + math.log(67)
            state = self.next[state][s]
        if not self.ends[state]:
            return -math.inf
        return (total + math.log(self.ends[state] / self.count[state])) / max(len(value), 1)

    def longest(self, run: str, start: int, least: float, shortest: int, seen: dict[tuple[int, int], float]) -> int:
        """End of the longest part of ``run`` from ``start`` to a separator or the end that fits, or ``start``.

        ``seen`` keeps how far earlier starts were above ``least`` at each
        separator. One that got as far in the same state with no less has
        already shown that nothing fits from there on.
        """
        state, total, best, digit, letter = 0, 0.0, start, False, False
        for i in range(start, len(run) + 1):
            if i == len(run) or run[i] in _SEPARATORS:
                size = i - start
                if digit and letter and size >= shortest and self.ends[state] and (
                        total + math.log(self.ends[state] / self.count[state])) / size >= least:
                    best = i
                above = total - least * size
                if seen.get((i, state), -math.inf) >= above:
                    break
                seen[i, state] = above
                if i == len(run):
                    break
            s = symbol(run[i])
            if s not in self.next[state]:
                break
            digit, letter = digit or s == "0", letter or s in "aAzZ"
            total += math.log(self.taken[state][s] / self.count[state] / _WIDTH.get(s, 1)) + math.log(67)
            state = self.next[state][s]
        return best


class SecretFormats:
    """One automaton per kind of labelled credential, each with the score its own values reach."""

    def __init__(self, labelled: list[tuple[str, str]], least_values: int = 20, missed: float = 0.05):
        by_kind = defaultdict(list)
        for kind, value in sorted(set(labelled)):
            by_kind[kind].append(value)
        self.formats = []
        for kind, values in sorted(by_kind.items()):
            if len(values) < least_values:
                continue
            automaton = FormatAutomaton(values)
            scores = sorted(automaton.score(v) for v in values)
            shortest = sorted(map(len, values))[int(missed * len(values))]
            self.formats.append((automaton, max(scores[int(missed * len(scores))], 0.2), shortest))

        self.shortest = min((shortest for *_, shortest in self.formats), default=math.inf)

    def parts(self, run: str) -> list[tuple[int, int]]:
        """(start, end) of the parts of a run that look like credentials: they mix digits and letters and fit a format.

        Parts lie between separators, which they may contain. The first and longest go first.
        """
        found, at = [], 0
        seen = [{} for _ in self.formats]
        for start in range(len(run)):
            if start < at or start and run[start - 1] not in _SEPARATORS:
                continue
            end = max(automaton.longest(run, start, least, shortest, known)
                      for (automaton, least, shortest), known in zip(self.formats, seen))
            if end > start:
                found.append((start, end))
                at = end
        return found


def find_spans(text: str, formats: SecretFormats) -> list[tuple[int, int, str, int]]:
    """The fixed patterns' spans and, outside of them, the parts of runs that fit a learned format."""
    found = base_spans(text)
    more, at = [], 0
    for match in _MIXED_RUN.finditer(text) if formats.formats else ():
        a, b = match.span()
        if b - a < formats.shortest:
            continue
        run = match[0]
        while at < len(found) and found[at][1] <= a:
            at += 1
        for start, end, *_ in found[at:]:
            if start >= b:
                break
            # No format has this mark, so no part reaches into a span.
            start, end = max(start - a, 0), max(min(end, b) - a, 0)
            run = run[:start] + "!" * (end - start) + run[end:]
        more += [(a + start, a + end, "format", a + start) for start, end in formats.parts(run)]
    return sorted(found + more, key=lambda s: (s[0], KINDS.index(s[2]))) if more else found


def learn_formats(documents: DataFrame, n_documents: int = SAMPLE_DOCUMENTS,
                  n_values: int = SAMPLE_VALUES) -> SecretFormats:
    """Infer formats from the credentials of at most ``n_documents`` documents and ``n_values`` values."""
    ship_library(documents.sparkSession)
    marked = documents.where(F.col("text").rlike(r"AKIA[A-Z0-9]{16}|(?i:passw|secret|token|api_?key)\w*[\"']? *[:=]"))

    def values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([[{"kind": k, "value": t[v:b]} for _, b, k, v in base_spans(t)] for t in texts.to_pylist()],
                           pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())])))

    find = F.arrow_udf(values, "array<struct<kind: string, value: string>>").asNondeterministic()
    ids = marked.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n_documents).distinct()
    chosen = marked.join(F.broadcast(ids), "doc_id").select(F.explode(find("text")).alias("v")).select("v.*").distinct()
    rows = chosen.orderBy(F.xxhash64("kind", "value"), "kind", "value").limit(n_values).collect()
    return SecretFormats([(r["kind"], r["value"]) for r in rows])


def scan(documents: DataFrame, formats: SecretFormats, mask: str = "[SECRET]") -> DataFrame:
    """``documents`` with ``secret_spans`` and ``masked_text``, from each whole text.

    A span has ``kind``, ``start`` and ``end`` (in code points, end exclusive).
    Spans come in order of start; in ``masked_text`` every credential value is
    replaced by ``mask``. A null text has no spans and stays null. Columns of
    these names are replaced.
    """
    ship_library(documents.sparkSession)
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def masked(text: str, spans: list[tuple[int, int, str, int]]) -> str:
        out, at = [], 0
        for _, end, _, value in sorted(spans, key=lambda s: s[3]):
            if end > at:
                out += [text[at:value], mask] if value >= at else []
                at = end
        return "".join([*out, text[at:]])

    def scanned(texts: list[bytes | None]) -> pa.StructArray:
        spans, cleaned = [], []
        for value in texts:
            text = None if value is None else value.decode()
            found = find_spans(text, formats) if text else []
            spans.append([{"kind": k, "start": a, "end": b} for a, b, k, _ in found])
            cleaned.append(masked(text, found) if found else text)
        return pa.StructArray.from_arrays([pa.array(spans, pa.list_(kind)), pa.array(cleaned, pa.string())],
                                          ["spans", "text"])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [scanned(part) for part in utf8_slices(texts)]
            yield pa.concat_arrays(parts) if parts else scanned([])
            del parts
        release_memory()

    found = F.arrow_udf(run, "struct<spans: array<struct<kind: string, start: long, end: long>>, text: string>")
    return documents.withColumn("_secrets", found.asNondeterministic()("text")).withColumns({
        "secret_spans": F.col("_secrets.spans"), "masked_text": F.col("_secrets.text")}).drop("_secrets")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document of a folder: counts by kind, and the spans as text and digest."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    spans = F.col("secret_spans")

    def listed(array):
        return F.array_join(F.transform(array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    return scan(documents, learn_formats(documents)).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter(spans, lambda s: s["kind"] != "format")), 256).alias("base_sha256"),
        listed(spans).alias("spans"))

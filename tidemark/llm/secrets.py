"""Secrets in texts: fixed patterns, and a conditional random field for what they miss.

The field tags the words of a text as beginning a secret, being inside one or
being outside. It sees a word's shape, its neighbours and what kind of file the
text looks like, but not the patterns. It tags every word that soon follows a
word such as password or key, and elsewhere the words of eight characters or more
with a digit, a sign or a capital after the first letter. All other words are
outside by definition. That splits a text into short chains, and the Viterbi
algorithm over these chains gives the same tags as over the whole text.

The patterns label some of the words that the field learns from. So that it
also learns what they do not describe, passwords and passphrases are made up
and put into copies of the texts.
"""

from __future__ import annotations

import math
import re
import string
import zlib
from bisect import bisect_left
from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.samples import bounded_sample
from tidemark.workers import returning_memory, ship_package

SAMPLE_TEXTS = 4_000
# What training takes of a text's words without secrets. Searching takes them all.
OTHER_CHAINS, CHAIN_WORDS = 4, 40
FEATURES = 1 << 12

# Texts that a task holds as Python strings at once while it searches them.
SEARCHED_TEXTS = 500

# Pattern kinds in the order in which spans with the same start are listed; "model" spans come last.
KINDS = ("assign", "access", "hex", "model")

_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_KEYWORDS = ("password", "passwd", "secret", "token", "api")

# Words after which every word may be a secret, and how many words that holds for.
_CUE = re.compile(r"pass(?:word|wd|phrase|code)|pwd|secret|token|credential|api[ _-]?key|\bkey\b|\blogin\b|\bpin\b")
_CUE_REACH = 5
_WORD = re.compile(r"""[^\s"'<>(){}\[\],;=:]+(?:={1,2}(?![^\s"',;)]))?""")
_LONG_WORD = re.compile(r"""[^\s"'<>(){}\[\],;=:]{8,}(?:={1,2}(?![^\s"',;)]))?""")
# What may stand between neighbouring words of one secret.
_BETWEEN = " \t\"'<>(){}[],;=:."

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Kind, start and end (code points, end exclusive) of all pattern matches, by start and kind."""
    found: list[Span] = []
    low = text.lower()
    if any(word in low for word in _KEYWORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m.group(1)) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _shape(word: str) -> list[str]:
    kinds = Counter("u" if c.isupper() else "l" if c.islower() else "d" if c.isdigit() else "s" for c in word)
    n = len(word)
    letters = Counter(word).values()
    entropy = -sum(k / n * math.log2(k / n) for k in letters)
    turns = sum(a.isdigit() != b.isdigit() for a, b in zip(word, word[1:]))
    return [
        "kinds=" + "".join(sorted(kinds)),
        f"length={min(n // 4, 12)}",
        f"entropy={int(entropy * 2)}",
        f"digits={int(8 * kinds['d'] / n)}",
        f"turns={min(turns // 2, 6)}",
        "hex" if all(c in "0123456789abcdef" for c in word) else "nohex",
        "head=" + re.sub(r"\d", "0", word[:2]),
        "capitals inside" if any(c.isupper() for c in word[1:]) and not word.isupper() else "plain capitals",
        "signs inside" if any(not c.isalnum() and c not in "-/.'" for c in word[1:-1]) else "no signs",
    ]


def _candidates(text: str) -> list[tuple[int, int, int]]:
    """Start and end of every word to tag, and how many words after a cue it comes (0: after none)."""
    found = {}
    for m in _LONG_WORD.finditer(text):
        word = m.group().rstrip(".?!")
        rest = word[1:]
        if len(word) >= 8 and not (rest.isalpha() and rest == rest.lower()):
            found[m.start()] = (m.start() + len(word), 0)
    for cue in _CUE.finditer(text.lower()) if len(text.lower()) == len(text) else _CUE.finditer(text):
        at = cue.end()
        # The rest of the word that holds the cue is no value.
        while at < len(text) and (text[at].isalnum() or text[at] in "_-"):
            at += 1
        for near in range(1, _CUE_REACH + 1):
            m = _WORD.search(text, at)
            if m is None:
                break
            at = m.end()
            end = m.start() + len(m.group().rstrip(".?") or m.group())
            if m.start() not in found or not 0 < found[m.start()][1] < near:
                found[m.start()] = (end, near)
    return [(start, *found[start]) for start in sorted(found)]


def chains(text: str) -> list[list[tuple[int, int, list[int]]]]:
    """Chains of neighbouring candidate words: start, end and hashed features of each."""
    out: list[list[tuple[int, int, list[int]]]] = []
    file_kind = None
    last_end = -1
    for start, end, near in _candidates(text):
        if start < last_end:
            continue
        if file_kind is None:
            marks = text.count("=") + text.count("{") + text.count(";")
            file_kind = [f"code={min(int(200 * marks / len(text)), 5)}", f"size={min(len(text).bit_length(), 16)}"]
        before = text[max(0, start - 48) : start].split()
        after = text[end : end + 24].split()
        names = [*_shape(text[start:end]), *file_kind, f"near={near}"]
        names += [f"before={w.strip(' :=').lower()}" for w in before[-1:]]
        names += [f"before2={w.lower()}" for w in before[-2:-1]] + [f"after={w[:3].lower()}" for w in after[:1]]
        names += ["assigned" if text[max(0, start - 3) : start].strip(" \"'")[-1:] in ("=", ":") else "loose"]
        names += ["address" if text[start - 1 : start] in "@." or text[end : end + 1] in ("@", ".") else "alone"]
        item = (start, end, [zlib.crc32(n.encode()) % FEATURES for n in names])
        if out and not text[last_end:start].strip(_BETWEEN):
            out[-1].append(item)
        else:
            out.append([item])
        last_end = end
    return out


class SecretTagger:
    """Linear-chain conditional random field over candidate words."""

    def __init__(self, emit: np.ndarray, move: np.ndarray):
        self.emit, self.move = emit, move  # features x tags; from tag x to tag

    def _scores(self, chain: list[list[int]]) -> np.ndarray:
        return np.array([self.emit[f].sum(axis=0) for f in chain])

    def decode(self, chain: list[list[int]]) -> list[int]:
        """The likeliest tags; the words before and after the chain are outside."""
        scores = self._scores(chain)
        best = self.move[OUTSIDE] + scores[0]
        back = []
        for row in scores[1:]:
            ways = best[:, None] + self.move
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + row
        tags = [int((best + self.move[:, OUTSIDE]).argmax())]
        for row in reversed(back):
            tags.append(int(row[tags[-1]]))
        return tags[::-1]

    def learn(self, chain: list[list[int]], tags: list[int], rate: float) -> None:
        """One gradient step on the chain's log likelihood, by forward and backward sums."""
        scores, n = self._scores(chain), len(chain)
        ahead = np.zeros((n, 3))
        ahead[0] = self.move[OUTSIDE] + scores[0]
        for i in range(1, n):
            ahead[i] = np.logaddexp.reduce(ahead[i - 1][:, None] + self.move, axis=0) + scores[i]
        behind = np.zeros((n, 3))
        behind[-1] = self.move[:, OUTSIDE]
        for i in range(n - 2, -1, -1):
            behind[i] = np.logaddexp.reduce(self.move + (scores[i + 1] + behind[i + 1])[None, :], axis=1)
        total = np.logaddexp.reduce(ahead[-1] + behind[-1])
        step = np.zeros((3, 3))
        here = np.exp(ahead + behind - total)
        step[OUTSIDE] -= here[0]
        step[:, OUTSIDE] -= here[-1]
        for i in range(1, n):
            step -= np.exp(ahead[i - 1][:, None] + self.move + (scores[i] + behind[i])[None, :] - total)
        for a, b in zip([OUTSIDE, *tags], [*tags, OUTSIDE]):
            step[a, b] += 1
        for i, features in enumerate(chain):
            change = -here[i]
            change[tags[i]] += 1
            np.add.at(self.emit, features, rate * change)
        self.move += rate * step
        self.move[OUTSIDE, INSIDE] = -1e4  # a secret starts with its beginning

    def spans(self, text: str) -> list[Span]:
        found: list[Span] = []
        for chain in chains(text):
            for (start, end, _), tag in zip(chain, self.decode([f for _, _, f in chain])):
                if tag == BEGIN:
                    found.append(("model", start, end))
                elif tag == INSIDE and found:
                    found[-1] = ("model", found[-1][1], end)
        return found


def label_chain(chain: list[tuple[int, int, list[int]]], spans: list[Span]) -> list[int]:
    """Tags of a chain's words from known spans."""
    tags, last = [], None
    for start, end, _ in chain:
        own = next((s for s in spans if s[1] < end and start < s[2]), None)
        tags.append(OUTSIDE if own is None else INSIDE if own == last else BEGIN)
        last = own
    return tags


def _invented(random: Random, words: list[str]) -> str:
    """A password that the patterns need not match: joined words, or signs and digits among letters."""
    kind = random.randrange(4)
    if kind == 0:
        return "".join(random.choice(words).capitalize() for _ in range(random.randint(2, 4)))
    if kind == 1:
        return random.choice("-_.&+").join(random.choice(words) for _ in range(random.randint(3, 4)))
    if kind == 2:
        return random.choice(words).capitalize() + random.choice("!&#$%@*") + str(random.randrange(10, 9999)) + random.choice("!&#$%")
    return "".join(random.choices(string.ascii_letters + string.digits + "!&#$%@*^+?", k=random.randint(8, 20))) + "x"


def with_invented_secret(text: str) -> tuple[str, list[Span]]:
    """A text with one made-up secret after a cue, one harmless cue and one joined word, and the secret's place."""
    random = Random(zlib.crc32(text.encode("utf-8", "surrogatepass")))
    words = [w for w in re.findall(r"[^\W\d_]{3,10}", text[:20_000])] or ["word", "other", "third"]
    cue = random.choice(["password", "Password", "secret key", "passphrase", "login password", "api key", "token", "pwd", "key"])
    secret = _invented(random, [w.lower() for w in words])
    lead = cue + random.choice([": ", " = ", "=", " is ", " ", ': "'])
    harmless = f"{random.choice(['password', 'secret', 'token', 'key', 'login'])}{random.choice([' ', ' ', ': '])}{' '.join(random.choices(words, k=4))}"
    joined = "".join(random.choice(words).capitalize() for _ in range(2))
    at = text.find(" ", random.randrange(len(text) + 1))
    at = len(text) if at < 0 else at
    before = f"{text[:at]} {joined} {random.choice(words)} {harmless} {' '.join(random.choices(words, k=3))} {lead}"
    tail = '"' if lead.endswith('"') else ""
    return f"{before}{secret}{tail}{text[at:]}", [("model", len(before), len(before) + len(secret))]


def train(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_texts: int = SAMPLE_TEXTS, epochs: int = 8
) -> SecretTagger:
    """Fit the field to at most ``sample_texts`` texts that hold a long word with digits, and a quarter as many others.

    Labels are what the patterns find and one made-up secret in a copy of each text.
    Of the chains without a secret, each text gives those near the made-up one
    and ``OTHER_CHAINS`` more; a chain is learned up to ``CHAIN_WORDS`` words.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(id_col, text_col).where(F.length(text_col) > 0)
    likely = F.col(text_col).rlike(r"[A-Za-z0-9+/_=-]{12}") & F.col(text_col).rlike("[0-9]{2}")
    sample = bounded_sample(docs.where(likely), id_col, sample_texts).union(
        bounded_sample(docs.where(~likely), id_col, sample_texts // 4)
    )

    def examples(batches):
        for batch in batches:
            features, tags = [], []
            for text in batch.column(0).to_pylist():
                longer, invented = with_invented_secret(text)
                (_, low, high), = invented
                spans = [(k, _ASSIGN.match(longer, i).start(1) if k == "assign" else i, j) for k, i, j in pattern_spans(longer)]
                spans = invented + [s for s in spans if s[2] <= low or high <= s[1]]
                others = 0
                for chain in chains(longer):
                    own = label_chain(chain, spans)
                    # A text's secrets, what stands near the made-up one, and a few other chains.
                    if any(own) or abs(chain[0][0] - low) < 150 or others < OTHER_CHAINS:
                        others += not any(own)
                        features.append([f for _, _, f in chain[:CHAIN_WORDS]])
                        tags.append(own[:CHAIN_WORDS])
            yield pa.RecordBatch.from_arrays(
                [pa.array(features, pa.list_(pa.list_(pa.int32()))), pa.array(tags, pa.list_(pa.int32()))],
                names=["features", "tags"],
            )

    rows = sample.select(text_col).mapInArrow(returning_memory(examples), "features array<array<int>>, tags array<int>").toArrow()
    seen = sorted(zip(rows.column("features").to_pylist(), rows.column("tags").to_pylist()))
    # A tag other than outside must be earned.
    model = SecretTagger(np.zeros((FEATURES, 3)), np.zeros((3, 3)))
    model.move[OUTSIDE, INSIDE] = -1e4
    random = np.random.default_rng(11)
    seen = [seen[i] for i in random.permutation(len(seen))[: 4 * sample_texts]]
    for epoch in range(epochs):
        for i in random.permutation(len(seen)):
            model.learn(*seen[i], rate=0.1 / (1 + epoch))
    return model


def find_spans(text: str | None, model: SecretTagger) -> tuple[list[Span], list[Span]]:
    """The pattern spans of a text, and these together with the field's that overlap none of them."""
    base = pattern_spans(text or "")
    def order(span: Span) -> tuple[int, int]:
        return span[1], KINDS.index(span[0])

    # Both lists are ordered by start; how far the pattern spans up to each one reach tells whether any overlaps.
    starts = [b[1] for b in base]
    reach = list(accumulate((b[2] for b in base), max))
    more = []
    for span in model.spans(text or ""):
        before = bisect_left(starts, span[2])
        if not before or reach[before - 1] <= span[1]:
            more.append(span)
    return base, sorted(base + more, key=order)


SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(docs: DataFrame, model: SecretTagger, text_col: str = "text") -> DataFrame:
    """Add ``secret_spans`` to every row: kind, start and end in code points, by start.

    The kinds are ``assign`` (a value given to a password, secret, token or API
    key), ``access`` (an access key id), ``hex`` (a long hexadecimal number) and
    ``model`` (found by the field alone). A null or empty text has no spans. An
    input column ``secret_spans`` is replaced.
    """
    return _with_spans(docs.drop("secret_spans"), model, text_col, redact=False)


def redact_secrets(docs: DataFrame, model: SecretTagger, text_col: str = "text") -> DataFrame:
    """Replace every secret in the texts by ``[SECRET]``; rows and columns stay as they are."""
    return _with_spans(docs, model, text_col, redact=True)


def _with_spans(docs: DataFrame, model: SecretTagger, text_col: str, redact: bool) -> DataFrame:
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches):
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in (b.slice(i, SEARCHED_TEXTS) for b in batches for i in range(0, len(b), SEARCHED_TEXTS)):
            texts = batch.column(text_col).to_pylist()
            spans = [find_spans(text, shared.value)[1] for text in texts]
            if redact:
                at = batch.schema.get_field_index(text_col)
                clean = pa.array([_redacted(t, s) for t, s in zip(texts, spans)], pa.string())
                yield batch.set_column(at, text_col, clean)
            else:
                rows = [[{"kind": k, "start": i, "end": j} for k, i, j in s] for s in spans]
                yield batch.append_column("secret_spans", pa.array(rows, kind))

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(returning_memory(find), ", ".join(fields if redact else [*fields, f"secret_spans {SPANS}"]))


def _redacted(text: str | None, spans: list[Span]) -> str | None:
    if not text or not spans:
        return text
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return "".join(parts) + text[at:]

"""Secrets in texts: strict patterns, and a conditional random field for what they miss.

The patterns find assignments to names like "password", access key ids and
long hexadecimal numbers. Other secrets are found by a linear-chain
conditional random field. It tags every token as the begin of a secret, inside
one or outside, by the token's own shape, the words around it and how much the
whole text looks like code or settings. The best sequence of tags comes from
Viterbi's algorithm.

Labelled secrets are hard to get, so the field learns from windows of the
corpus itself: what the patterns find there counts as secret, and made-up
credentials are put into some windows in the ways people write them down, next
to harmless settings that look alike.
"""

from __future__ import annotations

import base64
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import read_table

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
LONG_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: Patterns in the order in which their kinds are listed; the field's own finds come last.
KINDS = ("assign", "access", "hex", "secret")
SPANS = "array<struct<start:int,end:int,kind:string>>"

#: Words, numbers and everything that is written like one, with the signs that base64 ends with; other signs stand alone.
TOKEN = re.compile(r"""\w+(?:[+/.~-]+\w+)*(?:={1,2}(?![\w"'=]))?|[^\w\s]""")
BEGIN, INSIDE, OUTSIDE = 0, 1, 2
#: Places of the words that say something about a token, relative to it.
AROUND = (-3, -2, -1, 1)
#: Texts that the field learns from, at most, and tokens of a window.
LEARNED_FROM, WINDOW = 2_000, 28
#: Characters of tokens whose scores a task remembers.
REMEMBERED = 4_000_000
_LENGTHS = (1, 2, 3, 5, 7, 9, 11, 15, 19, 23, 31, 39, 63)
_PART = re.compile(r"[A-Z]?[^\W\d_A-Z]+|[A-Z]+")


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Places (start, end, kind) of what the strict patterns find, by start and kind."""
    lower, found = text.lower(), []
    if any(n in lower for n in NAMES):
        found += [(m.start(), m.end(), "assign") for m in ASSIGNED.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text)]
    found += [(*m.span(), "hex") for m in LONG_HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


# ---------------------------------------------------------------- features


def shape(token: str) -> list[str]:
    """What a token looks like by itself."""
    size = bisect_left(_LENGTHS, len(token))
    if token.isalpha():
        case = "l" if token.islower() else "u" if token.isupper() else "t" if token[1:].islower() else "m"
        return [f"a{case}", f"a{case}{size}"]
    kinds = "".join(
        k for k, has in (("l", re.search("[a-z]", token)), ("u", re.search("[A-Z]", token)), ("d", re.search("[0-9]", token)), ("s", re.search(r"[+/.~=_-]", token)), ("o", not token.isascii())) if has
    )
    changes = min(8, len(re.findall("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]", token)))
    out = [f"k{kinds}", f"k{kinds}{size}", f"c{changes}", f"b{token[:4]}"]
    if len(token) >= 8:
        out.append(f"v{10 * len(set(token)) // len(token)}")
        if re.fullmatch("[0-9a-f]+", token):
            out.append("hex")
    return out if kinds else [f"sign{token}"]


def parts(token: str) -> list[str]:
    """The words a token is made of, as its neighbours see it: dbPassword_2 is "db" and "password"."""
    return [p.lower() for p in _PART.findall(token)[:8]] or ["0" if token[0].isalnum() else token]


def text_kind(text: str) -> list[str]:
    """Two coarse features of a whole text: how many signs of settings and of code it has."""
    size = len(text) + 1
    settings, code = text.count("=") + text.count(":"), sum(map(text.count, "{}();<>"))
    return [f"f{min(6, int(400 * settings / size))}", f"g{min(6, int(200 * code / size))}"]


# ---------------------------------------------------------------- made-up examples

_SECRET_NAMES = ("password", "passwd", "pwd", "pass", "passphrase", "secret", "client_secret", "secretKey", "token", "auth_token", "accessToken", "api_key", "apikey", "API_KEY", "private_key", "access_key", "credentials", "auth", "DB_PASSWORD")
_PLAIN_NAMES = ("id", "name", "version", "user", "size", "date", "url", "path", "color", "count", "title", "host", "port", "email", "build", "key", "serial", "isbn")
_PLACEHOLDERS = ("required", "None", "null", "true", "changeme", "xxxx", "********", "your_password", "<password>", "${TOKEN}", "expired", "", "is", "invalid", "reset")
_SECRET_FORMS = ("{n}={v}", "{n} = {v}", "{n}: {v}", '{n} = "{v}"', "{n}='{v}'", '"{n}": "{v}"', "{n} := {v}", '{n} => "{v}"', "--{n} {v}", "{n} is {v}", "<{n}>{v}</{n}>", "Authorization: Bearer {v}", "Authorization: Basic {v}", "https://{w}:{v}@{w}.example.com", "{v}")
_PLAIN_FORMS = ("{n}={v}", "{n} = {v}", "{n}: {v}", '{n} = "{v}"', '"{n}": "{v}"', "--{n} {v}", "https://{w}.example.com/{n}/{v}", "{n} {v}", "{w}@{w}.example.com", "{v}")


def _drawn(rng: np.random.Generator, letters: str, low: int, high: int) -> str:
    return "".join(letters[i] for i in rng.integers(0, len(letters), rng.integers(low, high + 1)))


def made_up_secret(rng: np.random.Generator) -> str:
    """A random credential in one of the usual alphabets."""
    kind, plain = rng.integers(0, 6), string.ascii_letters + string.digits
    if kind == 0:
        return _drawn(rng, "0123456789abcdef", 24, 64)
    if kind == 1:
        return base64.b64encode(rng.bytes(int(rng.integers(12, 48)))).decode()
    if kind == 2:
        return _drawn(rng, string.ascii_lowercase, 2, 4) + "_" + _drawn(rng, plain, 16, 40)
    if kind == 3:
        return _drawn(rng, string.ascii_uppercase + string.digits, 16, 24)
    return _drawn(rng, plain, 16, 40) if kind == 4 else _drawn(rng, plain + "!#$%&*+-?^_", 10, 20)


def _harmless(rng: np.random.Generator, words: list[str]) -> str:
    a, b, c = (int(x) for x in rng.integers(1, 2000, 3))
    values = (str(a), f"{a}.{b}", f"{a % 9}.{b % 20}.{c % 99}", f"20{a % 30:02}-{b % 12 + 1:02}-{c % 28 + 1:02}", str(rng.integers(10**9, 10**16)), f"/{words[0]}/{words[-1]}.txt", f"+{a}-{b}-{c}", *words)
    return values[rng.integers(0, len(values))]


def example(tokens: list[str], rng: np.random.Generator) -> tuple[str, tuple[int, int] | None]:
    """A window with a made-up credential or a harmless setting in the middle, and where the credential stands."""
    words = [t for t in tokens if t.isalpha()] or ["word"]
    before, after = " ".join(tokens[: WINDOW // 2 - 6]) + " ", " " + " ".join(tokens[WINDOW // 2 - 6 :])
    kind, word = rng.random(), words[rng.integers(0, len(words))]
    name = str(rng.choice(_SECRET_NAMES if kind < 0.65 else _PLAIN_NAMES))
    if kind < 0.5:
        form, value = str(rng.choice(_SECRET_FORMS)), made_up_secret(rng)
    else:
        form, value = str(rng.choice(_PLAIN_FORMS)), str(rng.choice(_PLACEHOLDERS)) if kind < 0.65 else _harmless(rng, words)
    left, right = form.split("{v}", 1) if "{v}" in form else (form, "")
    left, right = (x.replace("{n}", name).replace("{w}", word) for x in (left, right))
    start = len(before) + len(left)
    return before + left + value + right + after, (start, start + len(value)) if kind < 0.5 else None


def labelled_windows(text: str, rng: np.random.Generator) -> Iterator[tuple[list[str], list[int]]]:
    """Windows of a text with a tag for each token: one as it is, one changed by ``example``, and one around a pattern's find."""
    found, tokens = pattern_spans(text), list(TOKEN.finditer(text))
    if not tokens:
        return
    at = [int(rng.integers(0, max(1, len(tokens) - WINDOW))) for _ in range(2)]
    if found:
        here = found[rng.integers(0, len(found))][0]
        at.append(max(0, bisect_left(tokens, here, key=lambda m: m.start()) - int(rng.integers(4, WINDOW - 8))))
    values = []
    for s, e, kind in found:
        values.append((ASSIGNED.match(text, s).start(1) if kind == "assign" else s, e))
    for i, first in enumerate(at):
        window = tokens[first : first + WINDOW]
        if i == 1:
            changed, span = example([m[0] for m in window], rng)
            yield tag_tokens(list(TOKEN.finditer(changed)), [span] if span else pattern_values(changed))
        else:
            yield tag_tokens(window, values)


def pattern_values(text: str) -> list[tuple[int, int]]:
    return [(ASSIGNED.match(text, s).start(1) if kind == "assign" else s, e) for s, e, kind in pattern_spans(text)]


def tag_tokens(tokens: list[re.Match], spans: list[tuple[int, int]]) -> tuple[list[str], list[int]]:
    tags, spans = [], sorted(spans)
    for i, m in enumerate(tokens):
        k = bisect_left(spans, (m.end(), 0)) - 1
        inside = k >= 0 and spans[k][0] < m.end() and spans[k][1] > m.start()
        starts = not i or not tags or tags[-1] == OUTSIDE or tokens[i - 1].start() < spans[k][0]
        tags.append((BEGIN if starts else INSIDE) if inside else OUTSIDE)
    return [m[0] for m in tokens], tags


# ---------------------------------------------------------------- the field


@dataclass
class SecretField:
    """Weights of the features for the three tags, and of each step from tag to tag."""

    weights: dict[str, np.ndarray]
    steps: np.ndarray

    def token_scores(self, token: str) -> np.ndarray:
        """What a token adds to the tags of its own place, and to those of the places that see it as a neighbour."""
        out = np.zeros((len(AROUND) + 1, 3), dtype="f4")
        for slot, names in enumerate(feature_names(token)):
            for n in names:
                if (w := self.weights.get(n)) is not None:
                    out[slot] += w
        return out.ravel()

    def tags(self, scores: np.ndarray) -> list[tuple[int, int]]:
        """The secrets (first and last token) of the best sequence of tags.

        Most tokens are so clearly outside that no other tag can pay off,
        whatever the tags around them are. They cut the text into short pieces,
        and each is solved by itself, with the same result as the whole.
        """
        before_other, before_inside = self._most_gained()
        follow = np.append(scores[1:, INSIDE] - scores[1:, BEGIN], -np.inf) + before_inside
        open_ = np.flatnonzero(scores[:, OUTSIDE] - scores[:, :2].max(axis=1) <= np.maximum(before_other, follow))
        found = []
        for piece in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1) if len(open_) else []:
            first = int(piece[0])
            tags = self._best(scores[first : first + len(piece)].tolist(), last=first + len(piece) == len(scores))
            for i, t in enumerate(tags):
                if t == BEGIN:
                    found.append((first + i, first + i))
                elif t == INSIDE:
                    found[-1] = found[-1][0], first + i
        return found

    def _most_gained(self) -> tuple[float, float]:
        """What the steps can gain at most from a tag that is not outside: before another tag or the end, and before "inside".

        "Inside" cannot follow "outside", so there the next token would have to begin a secret instead.
        """
        s, new = self.steps, (BEGIN, INSIDE)
        came = {t: max(s[a, t] - s[a, OUTSIDE] for a in range(3)) for t in new}
        other = max(came[t] + max(0, *(s[t, b] - s[OUTSIDE, b] for b in (BEGIN, OUTSIDE))) for t in new)
        longer = max(0, *(s[INSIDE, c] - s[BEGIN, c] for c in range(3)))
        return other, max(came[t] + s[t, INSIDE] - s[OUTSIDE, BEGIN] for t in new) + longer

    def _best(self, scores: list[list[float]], last: bool) -> list[int]:
        """Viterbi's algorithm between two tokens that are outside, or up to the end of the text."""
        (bb, bi, bo), (ib, ii, io), (ob, _, oo) = self.steps.tolist()
        begin, outside = ob + scores[0][BEGIN], oo + scores[0][OUTSIDE]
        inside, back = -1e9, []
        for to_begin, to_inside, to_outside in scores[1:]:
            b, i, o = begin + bb, inside + ib, outside + ob
            from_begin = BEGIN if b >= i and b >= o else INSIDE if i >= o else OUTSIDE
            new_begin = max(b, i, o) + to_begin
            b, i = begin + bi, inside + ii
            from_inside, new_inside = BEGIN if b >= i else INSIDE, max(b, i) + to_inside
            b, i, o = begin + bo, inside + io, outside + oo
            from_outside = OUTSIDE if o >= b and o >= i else BEGIN if b >= i else INSIDE
            begin, inside, outside = new_begin, new_inside, max(b, i, o) + to_outside
            back.append((from_begin, from_inside, from_outside))
        ends = (begin, inside, outside) if last else (begin + bo, inside + io, outside + oo)
        tags = [OUTSIDE if ends[OUTSIDE] >= max(ends) else ends.index(max(ends))]
        for comes in reversed(back):
            tags.append(comes[tags[-1]])
        return tags[::-1]


def feature_names(token: str) -> list[list[str]]:
    """Features for a token's own place and for each place that it is a neighbour of."""
    words = parts(token)
    return [shape(token), *([f"{at}{w}" for w in words] for at in AROUND)]


def fit_field(windows: list[tuple[list[str], list[int], list[str]]], rounds: int = 90, pull: float = 0.3) -> SecretField:
    """Fit the field to windows (tokens, tags, features of the text) by the gradient of their likelihood.

    Features seen less than three times are left out; ``pull`` draws weights to 0.
    """
    steps = np.zeros((3, 3))
    steps[OUTSIDE, INSIDE] = -1e9  # a secret begins before it goes on
    if not windows:
        return SecretField({"al": np.array([-9.0, -9, 9], dtype="f4")}, steps)
    length, number = max(len(t) for t, _, _ in windows), {}
    cell, feature = [], []
    tags, real = np.full((len(windows), length), OUTSIDE), np.zeros((len(windows), length), dtype=bool)
    for i, (tokens, wanted, whole) in enumerate(windows):
        tags[i, : len(tokens)], real[i, : len(tokens)] = wanted, True
        for j, token in enumerate(tokens):
            names = feature_names(token)
            for at, slot in zip((0, *AROUND), names, strict=True):
                if 0 <= j - at < len(tokens):
                    ids = [number.setdefault(n, len(number)) for n in slot]
                    cell += [i * length + j - at] * len(ids)
                    feature += ids
            ids = [number.setdefault(n, len(number)) for n in whole]
            cell += [i * length + j] * len(ids)
            feature += ids
    cell, feature = np.array(cell), np.array(feature)
    often = np.bincount(feature, minlength=len(number))[feature] >= 3
    cell, feature = cell[often], feature[often]
    # The same entries in two orders: by place, to add up scores, and by feature, to add up what is still missing.
    order = np.argsort(cell, kind="stable")
    placed, (places, place_starts) = feature[order], np.unique(cell[order], return_index=True)
    order = np.argsort(feature, kind="stable")
    missing, (features, feature_starts) = cell[order], np.unique(feature[order], return_index=True)

    weights = np.zeros((len(number), 3))
    wanted = np.eye(3)[tags] * real[..., None]
    from_tag = np.concatenate([np.full((len(windows), 1), OUTSIDE), tags[:, :-1]], axis=1)
    wanted_steps = np.zeros((3, 3))
    np.add.at(wanted_steps, (from_tag[real], tags[real]), 1)
    rates = [(np.zeros_like(x), np.zeros_like(x)) for x in (weights, steps)]
    scores, up = np.zeros((tags.size, 3)), np.zeros_like(weights)
    for r in range(1, rounds + 1):
        scores[places] = np.add.reduceat(weights[placed], place_starts)
        expected, expected_steps = _marginals(scores.reshape(*tags.shape, 3), steps, real)
        up[features] = np.add.reduceat((wanted - expected).reshape(-1, 3)[missing], feature_starts)
        up_steps = np.where(steps > -1e8, wanted_steps - expected_steps - pull * steps, 0)
        for x, g, (mean, square) in ((weights, up - pull * weights, rates[0]), (steps, up_steps, rates[1])):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            x += 0.15 * (mean / (1 - 0.9**r)) / (np.sqrt(square / (1 - 0.99**r)) + 1e-6)
    kept = np.flatnonzero(np.abs(weights).max(axis=1) > 1e-3)
    names = list(number)
    return SecretField({names[i]: weights[i].astype("f4") for i in kept.tolist()}, steps)


def _marginals(scores: np.ndarray, steps: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each tag at each place (0 beyond a window's end), and the expected number of each step."""
    move = np.exp(steps)[:, :, None]
    value = np.ascontiguousarray(np.exp(scores - scores.max(axis=2, keepdims=True)).transpose(1, 2, 0))
    there, length = real.T, scores.shape[1]
    ahead = [move[OUTSIDE] * value[0]]
    for v in value[1:]:
        now = (move * ahead[-1][:, None]).sum(axis=0) * v
        ahead.append(now / now.sum(axis=0))
    behind, both, total = np.ones_like(value[0]), np.zeros_like(value), np.zeros((3, 3))
    for i in range(length - 1, -1, -1):
        share = ahead[i] * behind
        both[i] = share / share.sum(axis=0) * there[i]
        if i:
            pairs = ahead[i - 1][:, None] * move * (behind * value[i])
            total += (pairs / pairs.sum(axis=(0, 1)) * there[i]).sum(axis=2)
            before = (move * (behind * value[i])).sum(axis=1)
            behind = np.where(there[i], before / before.sum(axis=0), 1)
    total[OUTSIDE] += both[0].sum(axis=1)
    return both.transpose(2, 0, 1), total


def learn_secrets(docs: DataFrame, text: str = "text", learned_from: int = LEARNED_FROM) -> SecretField:
    """Fit a field to windows of up to ``learned_from`` different texts, chosen by their hash."""
    hashed = docs.where(F.length(text) > 0).select(F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    chosen = hashed.groupBy("hash").agg(F.lit(1)).orderBy("hash").limit(learned_from).agg(F.max("hash")).first()[0]
    if chosen is None:
        return fit_field([])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for t, h in zip(b["text"], b["hash"].to_pylist(), strict=True):
                t = t.as_py()
                kind = text_kind(t)
                rows += [(h, i, tokens, tags, kind) for i, (tokens, tags) in enumerate(labelled_windows(t, np.random.default_rng(h % 2**63)))]
            kinds = {"hash": pa.int64(), "i": pa.int32(), "tokens": pa.list_(pa.string()), "tags": pa.list_(pa.int32()), "kind": pa.list_(pa.string())}
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))

    windows = hashed.where(F.col("hash") <= chosen).mapInArrow(work, "hash long, i int, tokens array<string>, tags array<int>, kind array<string>")
    # Copies of a text have the same windows.
    found = windows.where(F.size("tokens") > 0).dropDuplicates(["hash", "i"]).orderBy("hash", "i").collect()
    return fit_field([(r["tokens"], r["tags"], r["kind"]) for r in found])


class SecretFinder:
    """Applies a field to texts; the scores of tokens that come up again are remembered."""

    def __init__(self, field: SecretField, remembered: int = REMEMBERED):
        self._field, self._remembered = field, remembered
        self._forget()

        # Words that say something about their neighbours. Names of such features begin with the place.
        self._telling = {n[2:] if n[0] == "-" else n[1:] for n in field.weights if n[0] in "-1"}

    def _forget(self) -> None:
        self._number, self._held, self._rows = {}, 0, {}
        self._scores = np.zeros((1024, 3 * (len(AROUND) + 1)), dtype="f4")

    def _row(self, token: str) -> int:
        """The row of a token's scores. Plain words that tell nothing about their neighbours share one by case and length."""
        key = token
        if token.isalpha() and (token[1:].islower() or token.islower()) and token.lower() not in self._telling:
            key = ("l" if token.islower() else "t", bisect_left(_LENGTHS, len(token)))
        row = self._rows.get(key)
        if row is None:
            row = self._rows[key] = len(self._rows)
            if row == len(self._scores):
                self._scores = np.concatenate([self._scores, np.zeros_like(self._scores)])
            self._scores[row] = self._field.token_scores(token)
        return row

    def _numbers(self, tokens: list[str]) -> np.ndarray:
        number = self._number
        try:
            return np.fromiter(map(number.__getitem__, tokens), dtype="i8", count=len(tokens))
        except KeyError:
            for t in set(tokens).difference(number):
                number[t] = self._row(t)
                self._held += len(t)
            return np.fromiter(map(number.__getitem__, tokens), dtype="i8", count=len(tokens))

    def __call__(self, text: str) -> list[tuple[int, int]]:
        """Places of the secrets that the field finds in a whole text."""
        tokens = TOKEN.findall(text)
        if not tokens:
            return []
        if self._held > self._remembered:
            self._forget()
        numbers = self._numbers(tokens)
        each = self._scores[numbers]
        scores = each[:, :3] + sum(self._field.weights.get(k, 0) for k in text_kind(text))
        for slot, at in enumerate(AROUND, 1):  # a token sees the neighbour that stands ``at`` places from it
            part = each[:, 3 * slot : 3 * slot + 3]
            if at < 0:
                scores[-at:] += part[:at]
            else:
                scores[:-at] += part[at:]
        found = self._field.tags(scores)
        if not found:
            return []
        places = [m.span() for m in TOKEN.finditer(text)]
        return [(places[i][0], places[j][1]) for i, j in found]


def find_secrets(docs: DataFrame, field: SecretField | None = None, text: str = "text") -> DataFrame:
    """Add ``base_spans``, what the strict patterns find, and ``spans``, which adds the field's finds as kind "secret".

    Places are code points, ends exclusive, sorted by start and kind. The
    field's finds that overlap a pattern's are left out. Null and empty texts
    have no secrets. Columns of these names are replaced; an empty table gives
    no rows. Without ``field``, one is learned from the texts.
    """
    field = field or learn_secrets(docs, text)
    old = [f for f in docs.schema.fields if f.name not in ("base_spans", "spans")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = SecretFinder(field)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        for b in batches:
            base, every = [], []
            for t in b["__text"]:
                t = t.as_py() or ""
                strict = pattern_spans(t)
                starts, ends = [s for s, _, _ in strict], [0, *accumulate((e for _, e, _ in strict), max)]
                more = [(s, e, "secret") for s, e in find(t) if ends[bisect_left(starts, e)] <= s]
                base.append([dict(zip(("start", "end", "kind"), s, strict=True)) for s in strict])
                every.append([dict(zip(("start", "end", "kind"), s, strict=True)) for s in sorted(strict + more, key=lambda s: (s[0], KINDS.index(s[2])))])
            names = [f"c{i}" for i in range(len(old))] + ["base_spans", "spans"]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(base, kind), pa.array(every, kind)], names=names)

    # Numbered columns: the input may have any names, also some that differ in case only.
    held = [F.col(f"`{f.name}`").alias(f"c{i}") for i, f in enumerate(old)]
    schema = "".join(f"c{i} {f.dataType.simpleString()}, " for i, f in enumerate(old)) + f"base_spans {SPANS}, spans {SPANS}"
    found = docs.select(*held, F.col(f"`{text}`").cast("string").alias("__text")).mapInArrow(work, schema)
    return found.toDF(*(f.name for f in old), "base_spans", "spans")


def _listed(column: str) -> Column:
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each of the ``documents``: counts by pattern and the places."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [F.expr(f"CAST(size(filter(base_spans, s -> s.kind = '{k}')) AS BIGINT)").alias(f"n_{k}") for k in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(_listed("base_spans"), 256).alias("base_sha256"), _listed("spans").alias("spans"))

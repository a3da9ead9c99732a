"""Token ids of texts, by the vocabulary of a byte-level BPE tokenizer file.

Texts are cut into pre-tokens with array operations. Vocabulary strings that
are proven to encode alone as one token need no merging; other pre-tokens are
merged once and remembered.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from tokenizers import Tokenizer

from reelhouse.llm.arrays import span_hashes

_LETTER, _NUMBER, _OTHER, _SPACE, _END = range(5)
# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Endings that the pre-tokenizer splits off together with their apostrophe.
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")
REMEMBERED = 400_000


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = {"L": _LETTER, "N": _NUMBER}
    out = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    out[WHITE_SPACE] = _SPACE
    return out


@lru_cache(maxsize=1)
def _codes() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, 0x110000, dtype=np.uint64)


def pretokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, str]:
    """Start and end of every pre-token in the joined string, the index of
    each text's first one (and their number), and the joined string.

    A pre-token is a run of letters, of digits or of other signs, with one
    space before it; a contraction ending; or white space.
    """
    joined = "\0".join(texts) + "\0"
    point = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
    stops = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    kind = _classes()[point]
    kind[stops] = _END
    start = np.ones(len(point), dtype=bool)
    start[1:] = kind[1:] != kind[:-1]
    start[stops] = True
    following = np.append(kind[1:], _END)
    start |= (kind == _SPACE) & (following != _SPACE) & (following != _END)
    start[1:] &= ~((point[:-1] == 0x20) & (kind[:-1] == _SPACE) & (kind[1:] < _SPACE))
    for i in np.flatnonzero((point == 0x27) & start & (following == _LETTER)).tolist():
        size = 2 if joined[i + 1] in SHORT_ENDINGS else 3 if joined[i + 1 : i + 3] in LONG_ENDINGS else 0
        if size:
            start[i + 1] = False
            start[i + size] |= kind[i + size] == _LETTER
    at = np.flatnonzero(start)
    ends = np.append(at[1:], len(point))
    real = kind[at] != _END
    at, ends = at[real], ends[real]
    first = np.searchsorted(at, np.concatenate([[0], stops + 1]))
    return at, ends, first, joined


def whole_tokens(tokenizer: Tokenizer) -> dict[str, int]:
    """Vocabulary strings that, alone, are one pre-token and encode as that
    one token. Proven by encoding each of them."""
    whole, size = {}, tokenizer.get_vocab_size()
    for lo in range(0, size, 4096):
        texts = [(i, tokenizer.decode([i], skip_special_tokens=False)) for i in range(lo, min(lo + 4096, size))]
        texts = [(i, t) for i, t in texts if t and "\ufffd" not in t and "\0" not in t]
        _, _, first, _ = pretokens([t for _, t in texts])
        encoded = tokenizer.encode_batch_fast([t for _, t in texts], add_special_tokens=False)
        whole |= {t: i for (i, t), e, n in zip(texts, encoded, np.diff(first), strict=True) if e.ids == [i] and n == 1}
    return whole


def _byte_signs() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one sign: printable Latin-1
    bytes as themselves, the others as the code points from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


def merger(spec: str) -> Callable[[list[str]], list[bytes]]:
    """A function from pre-tokens to their ids, as packed 32-bit numbers.

    Where the file lists its merges in the order of the ids they make, an id
    is its own merge rank, and the faster rank-based merger gives the same ids
    as the tokenizer; otherwise the tokenizer itself merges.
    """
    model = json.loads(spec)["model"]
    vocab = model.get("vocab", {})
    made = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in model.get("merges", [])]
    if model["type"] == "BPE" and not model.get("ignore_merges") and made == sorted(made):
        signs, special = _byte_signs(), {t["content"] for t in json.loads(spec).get("added_tokens", [])}
        ranks = {bytes(signs[c] for c in token): i for token, i in vocab.items() if token not in special}
        encoding = tiktoken.Encoding("vocabulary", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        return lambda strings: [np.array(encoding.encode_ordinary(s), dtype=np.uint32).tobytes() for s in strings]
    tokenizer = Tokenizer.from_str(spec)
    return lambda strings: [
        np.array(e.ids, dtype=np.uint32).tobytes() for e in tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    ]


class TokenCounter:
    """Encodes texts with one tokenizer; ``spec`` is the text of its file."""

    def __init__(self, spec: str, whole: dict[str, int]):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.merge = merger(spec)
        self.special = [t["content"] for t in json.loads(spec).get("added_tokens", [])]
        at, ends, _, joined = pretokens(list(whole))
        ids = np.fromiter(whole.values(), np.uint32, len(whole))
        self.whole = dict(zip(self._hash(joined, at, ends).tolist(), (i.tobytes() for i in ids), strict=True))
        self.known = dict(self.whole)

    @staticmethod
    def _hash(joined: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return span_hashes(_codes()[np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)], starts, ends)

    def _merged(self, joined: str, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
        """For each pre-token the number of its entry, and the entries' ids."""
        code, distinct = pd.factorize(self._hash(joined, starts, ends))
        if len(self.known) > REMEMBERED:
            self.known = dict(self.whole)
        known, keys = self.known, distinct.tolist()
        ids = list(map(known.get, keys))
        if missing := [k for k, entry in enumerate(ids) if entry is None]:
            place = np.empty(len(keys), dtype=np.int64)
            place[code] = np.arange(len(code))
            strings = [joined[starts[p] : ends[p]] for p in place[missing].tolist()]
            for k, entry in zip(missing, self.merge(strings), strict=True):
                ids[k] = known[keys[k]] = entry
        return code, ids

    def _with_special(self, texts: list[str]) -> list[int]:
        """Texts that hold the string of a special token. Those strings are
        matched before anything else, so such texts go to the tokenizer whole."""
        return [i for i, t in enumerate(texts) if any(s in t for s in self.special)]

    def counts(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        starts, ends, first, joined = pretokens(texts)
        code, ids = self._merged(joined, starts, ends)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        out = np.diff(np.concatenate([[0], np.cumsum(sizes[code])])[first])
        for i in self._with_special(texts):
            out[i] = len(self.tokenizer.encode(texts[i], add_special_tokens=False).ids)
        return out

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        starts, ends, first, joined = pretokens(texts)
        code, ids = self._merged(joined, starts, ends)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), dtype=np.uint32)
        begin = np.concatenate([[0], np.cumsum(sizes)])[:-1]
        each = sizes[code]
        upto = np.concatenate([[0], np.cumsum(each)])
        tokens = flat[np.repeat(begin[code] - upto[:-1], each) + np.arange(upto[-1])]
        out = np.split(tokens, upto[first[1:-1]]) if texts else []
        for i in self._with_special(texts):
            out[i] = np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, dtype=np.uint32)
        return out


@lru_cache(maxsize=1)
def _counter(spec: str, whole: tuple[tuple[str, int], ...]) -> TokenCounter:
    return TokenCounter(spec, dict(whole))


@lru_cache(maxsize=1)
def _proven(spec: str) -> tuple[tuple[str, int], ...]:
    return tuple(whole_tokens(Tokenizer.from_str(spec)).items())


class SharedTokenizer:
    """A tokenizer file read once by Spark's driver; every Python worker
    builds its counter once. Its size is that of the vocabulary."""

    def __init__(self, spark, path: str):
        with open(path, encoding="utf-8") as f:
            spec = f.read()
        self._shared = spark.sparkContext.broadcast((spec, _proven(spec)))

    def counter(self) -> TokenCounter:
        return _counter(*self._shared.value)

"""Byte-pair encoding and decoding with word ends.

A word is held as a short contiguous list of part ids, beside the merge rank
of every pair of neighbours. The lowest rank is looked up, the boundary
between its two parts is deleted and the ranks beside it are refreshed, until
no pair can merge. Words recur, so each worker remembers the latest ones.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inningscast.llm.common import map_batches
from inningscast.llm.token_files import WordMemo

# Rank of a pair that cannot merge.
NEVER = 1 << 60
# Longer pieces find the lowest rank with a heap: a scan per merge would take
# time that grows with the square of the length.
SHORT = 200
# Unicode white space. str.split() would part words at four control characters too.
SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
CONTROLS = re.compile(r"[\x1c-\x1f]")


class WordBpe:
    """A BPE model of the ``tokenizers`` JSON format that drops white space."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        model = parts["model"]
        tokenizer = Tokenizer.from_str(definition)
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.vocabulary = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in parts.get("added_tokens", [])}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.names = {i: t for t, i in (*self.vocabulary.items(), *self.special.items())}
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[self.vocabulary[a], self.vocabulary[b]] = rank, self.vocabulary[a + b]
        kinds = [n["type"] for n in (parts.get("normalizer") or {}).get("normalizers", [])]
        self.lower = kinds == ["NFC", "Replace", "Lowercase"]
        self.letters: dict[str, str] = {}
        self.blank = False  # whether some word has no token
        self.memo = WordMemo(250_000)

    def merge(self, piece: str) -> list[int]:
        """The ids of one piece of text, as a list of parts merged by rank."""
        symbols = [*piece[:-1], piece[-1] + self.suffix]
        parts = [self.vocabulary[s] for s in symbols if s in self.vocabulary]
        if len(parts) > SHORT:
            return self._merge_long(parts)
        merges, no = self.merges, (NEVER, 0)
        ranks = [merges.get(p, no)[0] for p in zip(parts, parts[1:])]
        while ranks:
            low = min(ranks)
            if low == NEVER:
                break
            i = ranks.index(low)
            parts[i] = merges[parts[i], parts[i + 1]][1]
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = merges.get((parts[i], parts[i + 1]), no)[0]
            if i:
                ranks[i - 1] = merges.get((parts[i - 1], parts[i]), no)[0]
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        n = len(parts)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap = [(self.merges[p][0], i, p) for i, p in enumerate(zip(parts, parts[1:])) if p in self.merges]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j >= n or (parts[i], parts[j]) != pair:
                continue
            parts[i], parts[j], after[i] = self.merges[pair][1], None, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a in (before[i], i):
                b = after[a] if a >= 0 else n
                if b < n and (parts[a], parts[b]) in self.merges:
                    heapq.heappush(heap, (self.merges[parts[a], parts[b]][0], a, (parts[a], parts[b])))
        return [p for p in parts if p is not None]

    def word(self, word: str) -> tuple[str, str]:
        """The ids of a word as decimal text, and its decoded text."""
        core = word.rstrip(".,;:!?")
        if core and core != word and core.isalpha():
            # Letters and the marks after them are always separate pieces.
            (a, b), (c, d) = self.known(core), self.known(word[len(core):])
            return f"{a} {c}", f"{b} {d}"
        ids: list[int] = []
        if self.lower and word.isalpha() and word.islower() and unicodedata.is_normalized("NFC", word):
            ids = self.merge("".join([self.letters.get(c) or self._letter(c) for c in word]))
        else:
            for text in self.specials.split(word) if self.specials else [word]:
                if text in self.special:
                    ids.append(self.special[text])
                elif text:
                    for piece, _ in self.split(self.normalize(text)):
                        ids += self.merge(piece)
        self.blank |= not ids
        return " ".join(map(str, ids)), self.decode(ids)

    def known(self, word: str) -> tuple[str, str]:
        """``word`` by way of the memo; very long words are not kept."""
        value = self.memo.get(word)
        if value is None:
            value = self.word(word)
            if len(word) < 100:
                self.memo.put(word, value)
        return value

    def _letter(self, letter: str) -> str:
        self.letters[letter] = "".join([p for p, _ in self.split(letter)])
        return self.letters[letter]

    def decode(self, ids: list[int]) -> str:
        """Tokens by name, joined by spaces, as a model without a decoder gives them."""
        return " ".join([self.names[i] for i in ids])

    def encode(self, text: str | None) -> tuple[str, str]:
        """The ids of a text as decimal text, and its decoded text."""
        if not text:
            return "", ""
        if self.lower and "\u03a3" not in text and "<|" not in text:
            text = text.lower()  # fewer different words; a capital sigma depends on its place
        words = SPACE.split(text) if CONTROLS.search(text) else text.split()
        found = list(map(self.memo.new.get, words))
        if None in found:
            known = self.known
            found = [known(w) if f is None else f for w, f in zip(words, found)]
        if self.blank:
            found = [f for f in found if f[0]]
        return " ".join([f[0] for f in found]), " ".join([f[1] for f in found])


_models: dict[int, WordBpe] = {}


def encode_and_decode(docs: DataFrame, tokenizer: str, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Encode every text and decode the ids again.

    ``tokenizer`` is the JSON definition. Returns ``doc_id``, ``n_tokens``,
    ``ids_sha256`` (of the decimal ids joined by spaces) and
    ``decoded_sha256``. A null or empty text has no tokens. Rows are treated
    one by one, so repeated and null ids need no rule.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def code(batches):
        key = hash(sent.value)
        if key not in _models:
            _models[key] = WordBpe(sent.value)
        model = _models[key]
        for b in batches:
            out = {"doc_id": b["doc_id"], "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
            for text in b["text"]:
                ids, decoded = model.encode(text)
                out["n_tokens"].append(ids.count(" ") + 1 if ids else 0)
                out["ids_sha256"].append(hashlib.sha256(ids.encode()).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(decoded.encode()).hexdigest())
            yield out

    return map_batches(docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")),
                       code, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

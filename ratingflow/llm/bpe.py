"""Byte-pair encoding and decoding of whole texts.

The encoder does not merge pairs step by step.  An automaton over the
vocabulary reports which tokens are suffixes of each prefix of a word.  A
prefix has exactly one encoding, so it has exactly one last token: the one
that may follow the last token of the prefix before it.  Storing that token
for every prefix and following the stored tokens back from the end gives the
same ids as merging.

Two tokens may be neighbours if merging their joined text never joins across
the seam.  While a token is built, its part at the seam grows from a single
character to the whole; each such part is there until the merge that takes it
up.  The seam gives way if two parts that exist at the same time have a merge
that comes before the merges taking them up.
"""

from __future__ import annotations

import json
import unicodedata
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ratingflow.llm.batches import map_batches, schema_with, slices

_WORD_END = "\ue000"  # stands for the end-of-word suffix as one character
_NEVER = 1 << 62


def _byte_letters() -> dict[str, str]:
    """Printable stand-ins that byte-level vocabularies use, each with its byte as a Latin-1 character."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(others)}


class BpeModel:
    """A tokenizers file with a byte-level BPE model and an end-of-word suffix.

    ``spec`` is the text of the file.  Supported are files whose normalizer
    composes characters (NFC), joins white space and lower-cases, which split
    words by a pattern and drop the rest.
    """

    def __init__(self, spec: str, cache_size: int = 400_000):
        file = json.loads(spec)
        model = file["model"]
        kinds = [n["type"] for n in (file["normalizer"] or {}).get("normalizers", [])]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or kinds != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("not a lower-casing BPE tokenizer with an end-of-word suffix")
        splitter = file["pre_tokenizer"]["pretokenizers"][0]
        self._pieces = regex.compile(splitter["pattern"]["Regex"])
        self._special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self._special_pattern = regex.compile("|".join(map(regex.escape, self._special)) or r"(?!)")
        self.strings = [""] * (1 + max([*model["vocab"].values(), *self._special.values()]))
        for text, i in [*model["vocab"].items(), *self._special.items()]:
            self.strings[i] = text
        self._build(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self._fits: dict[int, bool] = {}
        self._known: dict[str, bytes] = {}
        self._known_pieces: dict[str, list[int]] = {}
        self._cache_size = cache_size

    def _build(self, vocab: dict[str, int], merges: list, suffix: str) -> None:
        self._rank: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(merges):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            pair = (vocab[a], vocab[b])
            self._rank[pair] = rank
            parts[vocab[a + b]] = (*pair, rank)
        size = len(self.strings)
        # per token its parts at the right and left edge, with the merge that takes each up
        self._right: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        self._left: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        for token in vocab.values():
            for edges, side in ((self._right, 1), (self._left, 0)):
                part, taken = token, _NEVER
                while True:
                    edges[token].append((part, taken))
                    if part not in parts:
                        break
                    part, taken = parts[part][side], parts[part][2]
        letters = _byte_letters()
        self._length = array("i", [0] * size)
        self._automaton = ahocorasick.Automaton()
        reachable: dict[int, bool] = {}
        for token in sorted(vocab.values(), key=lambda t: parts.get(t, (0, 0, -1))[2]):
            if token in parts:  # a token that merging its own text would not give never occurs
                a, b, rank = parts[token]
                reachable[token] = reachable[a] and reachable[b] and self._seam_holds(a, b, rank)
            else:
                reachable[token] = True
            text = self.strings[token]
            ends = text.endswith(suffix) and len(text) > len(suffix)
            plain = "".join(letters[c] for c in (text[:-len(suffix)] if ends else text)) + _WORD_END * ends
            self._length[token] = len(plain)
            if reachable[token]:
                self._automaton.add_word(plain, token)
        self._automaton.make_automaton()

    def _seam_holds(self, left: int, right: int, before: int = _NEVER) -> bool:
        """Whether no merge ranked under ``before`` joins the two tokens' texts."""
        for a, a_taken in self._right[left]:
            for b, b_taken in self._left[right]:
                rank = self._rank.get((a, b))
                # of equal merges the left one comes first
                if rank is not None and rank < a_taken and rank <= b_taken and rank < before:
                    return False
        return True

    def _encode_piece(self, piece: str) -> list[int]:
        text = piece.encode("utf-8", "replace").decode("latin-1") + _WORD_END
        last = [-1] * (len(text) + 1)
        fits, length = self._fits, self._length
        for end, token in self._automaton.iter(text):
            if last[end + 1] >= 0:
                continue
            start = end + 1 - length[token]
            if start:
                previous = last[start]
                if previous < 0:
                    continue
                pair = previous << 32 | token
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = self._seam_holds(previous, token)
                if not fit:
                    continue
            last[end + 1] = token
        out, at = [], len(text)
        while at:
            out.append(last[at])
            at -= length[last[at]]
        return out[::-1]

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids of a text without blanks, as 32-bit numbers."""
        if not self._special_pattern.search(chunk):
            return array("i", self._encode_plain(chunk)).tobytes()
        ids, at = array("i"), 0
        for special in self._special_pattern.finditer(chunk):
            ids.extend(self._encode_plain(chunk[at:special.start()]))
            ids.append(self._special[special[0]])
            at = special.end()
        ids.extend(self._encode_plain(chunk[at:]))
        return ids.tobytes()

    def _encode_plain(self, text: str) -> list[int]:
        if not text.isascii():
            # final sigma has no form of its own when single characters are lower-cased
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        out, known = [], self._known_pieces
        for piece in self._pieces.findall(text.lower()):
            ids = known.get(piece)
            if ids is None:
                if len(known) >= self._cache_size:
                    known.clear()
                ids = known[piece] = self._encode_piece(piece)
            out += ids
        return out

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text; none for null or empty."""
        known, out = self._known, []
        for chunk in (text or "").replace("\n", " ").split(" "):
            ids = known.get(chunk)
            if ids is None:
                if len(known) >= self._cache_size:
                    known.clear()
                    if len(self._fits) >= 2 * self._cache_size:
                        self._fits.clear()
                ids = self._encode_chunk(chunk)
                if len(chunk) < 64:
                    known[chunk] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), dtype=np.int32)

    def decode(self, ids: list[int]) -> str:
        """The tokens' texts with one blank between them, as the file sets no decoder."""
        return " ".join(map(self.strings.__getitem__, ids))


_models: dict[int, BpeModel] = {}


def _model(spec: str) -> BpeModel:
    """The model, built once in each worker process."""
    key = hash(spec)
    if key not in _models:
        _models.clear()
        _models[key] = BpeModel(spec)
    return _models[key]


def encode_texts(df: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids",
                 decoded: str | None = None) -> DataFrame:
    """Add the token ids of every whole text (and, if named, the text decoded
    from those ids).

    ``tokenizer_file`` is read where this function is called; tasks get its
    content.  A null or empty text gives no ids and decodes to an empty text.
    Columns of ``df`` named like the new ones are replaced; all others pass
    through unchanged.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = df.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in df.columns if c not in (ids, decoded)]
    source = df.select(*[df[c] for c in kept], df[text].alias("_text"))
    schema = schema_with(df.select(kept), f"`{ids}` array<int>" + f", `{decoded}` string" * bool(decoded))

    def run(batches):
        model = _model(spec.value)
        for part in slices(batches, "_text", 1 << 20):
            encoded = [model.encode(t) for t in part.column(part.num_columns - 1).to_pylist()]
            offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
            values = pa.array(np.concatenate(encoded), pa.int32())
            columns = [*part.columns[:-1], pa.ListArray.from_arrays(pa.array(offsets), values)]
            if decoded:
                columns.append(pa.array([model.decode(i.tolist()) for i in encoded], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, [*kept, ids, *[decoded] * bool(decoded)])

    return map_batches(source, run, schema)


def decode_ids(df: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the text that the ids stand for; null or no ids give an empty text."""
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = df.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in df.columns if c != text]
    source = df.select(*kept)

    def run(batches):
        model = _model(spec.value)
        for batch in batches:
            texts = [model.decode(i or []) for i in batch.column(kept.index(ids)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*kept, text])

    return map_batches(source, run, schema_with(source, f"`{text}` string"))

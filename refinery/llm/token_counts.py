"""Token counts of whole texts, from a transducer compiled out of a subword vocabulary.

A merge vocabulary (byte-pair encoding as the ``sentencepiece`` library reads it)
tokenizes a text by merging neighbours, best piece first. What one more character
changes depends only on the last few characters and the tokens that end there, so
the tokenizer is a finite-state machine: :class:`CountingTransducer` reads a text
character by character, and every transition carries the number of tokens it adds
(less than one when it merges earlier ones). States are compiled when a text first
reaches them and shared by all texts with the same ending.

Long texts are cut into chunks that are read on different executors. What a chunk
does to the state it is entered in is its *state map*: up to the first place where
all states meet (a space after a word, or a character without a piece) it depends on
that state, from there on it does not. Maps join associatively, so a text's chunks
are joined in pairs, as in a parallel prefix sum.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from refinery.llm.rows import ROW_KEYS, row_keys

VOCABULARY = "piece_bpe_32k.model"
CHUNK_CHARS = 1_000_000
TOKEN_LIMIT = 4096
# What a Python worker remembers at most; beyond either number all is forgotten and compiled again as needed.
MAX_TRANSITIONS = 800_000
MAX_WORDS = 300_000
_SPACE = "▁"  # a space, in pieces
_WORDS = re.compile(" +[^ ]*").findall


class _State(dict):
    """Transitions by character: the next state and the tokens added.

    ``recent`` is the longest ending of the text that a piece goes on from.
    ``ends[k]`` holds the token that ends k characters back and the number of
    tokens up to there, less the number up to here; None where no piece starts.
    """

    __slots__ = ("compile", "recent", "ends")

    def __init__(self, compile, recent: str, ends: tuple):
        super().__init__()
        self.compile, self.recent, self.ends = compile, recent, ends

    def __missing__(self, char: str) -> tuple[_State, int]:
        found = self[char] = self.compile(self, char)
        return found


class _Words(dict):
    """Tokens by word with its spaces, counted when first looked up."""

    def __init__(self, count):
        super().__init__()
        self._count = count

    def __missing__(self, word: str) -> int:
        tokens = self[word] = self._count(word)
        return tokens


class CountingTransducer:
    """Counts the tokens of texts as the vocabulary's own library does."""

    def __init__(self, file: str):
        model = SentencePieceProcessor(model_file=file)
        reserved = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        usable = [i for i in range(model.get_piece_size()) if not any(test(i) for test in reserved)]
        self._scores = {model.id_to_piece(i).replace(_SPACE, " "): model.get_score(i) for i in usable}
        if any(" " in piece.lstrip(" ") for piece in self._scores):
            raise ValueError(f"{file} has pieces that hold a space after a word")
        self._openings = {piece[:k] for piece in self._scores for k in range(1, len(piece))}
        self._letters = set("".join(self._scores))
        self._forget()

    def _forget(self) -> None:
        self._states, self._fits, self._compiled, self._words = {}, {}, 0, _Words(self._read)
        self._start = self._state("", ((None, 0),))

    def _state(self, recent: str, ends: tuple) -> _State:
        key = (recent, ends)
        if key not in self._states:
            self._states[key] = _State(self._compile, recent, ends)
        return self._states[key]

    def _merged(self, text: str) -> list[str]:
        """The tokens of a few characters: the best-scored neighbours merge, leftmost first, until none are left."""
        parts = list(text)
        while len(parts) > 1:
            options = [(-self._scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self._scores]
            if not options:
                break
            _, i = min(options)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _follows(self, last: str | None, token: str) -> bool:
        """Whether ``token`` stays whole right after ``last``, or at the start of a text."""
        key = (last, token)
        if key not in self._fits:
            self._fits[key] = self._merged((last or "") + token) == ([token] if last is None else [last, token])
        return self._fits[key]

    def _compile(self, state: _State, char: str) -> tuple[_State, int]:
        self._compiled += 1
        if char not in self._letters:
            return self._start, len(char.encode())  # one token per byte
        recent, ends = state.recent, state.ends
        if char == " " and recent[-1:] != " " and state is not self._start:
            return self._start[" "]
        for k in range(len(recent), -1, -1):
            token = recent[len(recent) - k:] + char
            if ends[k] and (k == 0 or token in self._scores) and self._follows(ends[k][0], token):
                break
        added = ends[k][1] + (1 if token in self._scores else len(token.encode()))
        grown = recent + char
        while grown and grown not in self._openings:
            grown = grown[1:]
        kept = [(token, 0)]
        for back in range(1, len(grown) + 1):
            used = ends[back - 1] and grown[len(grown) - back:] in self._openings
            kept.append((ends[back - 1][0], ends[back - 1][1] - added) if used else None)
        return self._state(grown, tuple(kept)), added

    def _read(self, text: str) -> int:
        state, tokens = self._start, 0
        for char in text:
            state, added = state[char]
            tokens += added
        return tokens

    def count(self, text: str) -> int:
        """The tokens of a text that begins where all states meet.

        States also meet at every space after a word. The path of a word is
        therefore followed once, and its tokens are remembered.
        """
        if len(self._words) > MAX_WORDS:
            self._words.clear()
        if self._compiled > MAX_TRANSITIONS:
            self._forget()
        first = text.find(" ")
        if first < 0:
            return self._read(text)
        return self._read(text[:first]) + sum(map(self._words.__getitem__, _WORDS(text, first)))

    def _meets(self, chunk: str, i: int) -> bool:
        return i > 0 and chunk[i - 1] != " " if chunk[i] == " " else chunk[i] not in self._letters

    def state_map(self, chunk: str) -> tuple[str, int | None, str]:
        """A chunk's state map: the text before the first place where all states meet, the tokens from there to the
        last such place, and the text after it. Without such a place all text comes first, and the tokens are None.
        """
        first = next((i for i in range(len(chunk)) if self._meets(chunk, i)), None)
        if first is None:
            return chunk, None, ""
        last = next(i for i in range(len(chunk) - 1, -1, -1) if self._meets(chunk, i))
        return chunk[:first], self.count(chunk[first:last]), chunk[last:]

    def _joined(self, a: tuple, b: tuple | None) -> tuple:
        if b is None:
            return a
        if a[1] is None:
            return a[0] + b[0], b[1], b[2]
        if b[1] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self.count(a[2] + b[0]) + b[1], b[2]

    def total(self, maps: list[tuple]) -> int:
        """The tokens of a whole text from the state maps of its chunks, in order."""
        while len(maps) > 1:
            maps = [self._joined(a, b) for a, b in zip_longest(maps[::2], maps[1::2])]
        head, tokens, tail = maps[0]
        return self.count(head) + (tokens or 0) + self.count(tail)


@lru_cache(maxsize=1)
def _transducer(file: str) -> CountingTransducer:
    """One per Python worker, which keeps it for its next tasks."""
    return CountingTransducer(file)


def _count_texts(file: str):
    def run(batches):
        machine = _transducer(file)
        for batch in batches:
            counts = [machine.count(text) if text else 0 for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    return run


def _map_chunks(file: str):
    def run(batches):
        machine = _transducer(file)
        for batch in batches:
            maps = [machine.state_map(text) for text in batch["text"].to_pylist()]
            columns = [pa.array([m[i] for m in maps], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=[*batch.schema.names[:-1], "head", "tokens", "tail"])

    return run


def _join_maps(file: str):
    def run(batches):
        machine = _transducer(file)
        for batch in batches:
            totals = [machine.total([(m["head"], m["tokens"], m["tail"]) for m in maps]) for maps in batch["maps"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], batch["copies"], pa.array(totals, pa.int64())],
                                             names=["doc_id", "n_bytes", "copies", "n_tokens"])

    return run


def token_counts(docs: DataFrame, file: str | None = None, limit: int = TOKEN_LIMIT, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """One row per document with the number of its tokens, without begin, end or other added tokens.

    ``file`` is the vocabulary, by default ``piece_bpe_32k.model`` in the folder that
    ``TOKENIZER_DIR`` names. A null text counts as empty and has no tokens; repeated
    rows are all counted; an empty table gives an empty result; other columns of
    ``docs`` are ignored. Texts over ``chunk_chars`` characters are dealt out to many
    tasks in chunks, the others are counted where they are read.

    Columns: doc_id, n_bytes (of the text in UTF-8), n_tokens, over_limit (more than ``limit`` tokens).
    """
    file = file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    kind = docs.schema["doc_id"].dataType.simpleString()
    read = F.concat(F.lit(" "), F.translate("text", _SPACE, " "))  # the vocabulary puts a space before every text
    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = rows.where(~is_long).withColumn("text", F.when(F.col("n_bytes") > 0, read))
    counted = short.mapInArrow(_count_texts(file), f"doc_id {kind}, n_bytes long, n_tokens long")

    starts = F.sequence(F.lit(0), F.floor(F.length("text") / chunk_chars).cast("int"))
    chunks = (
        rows.where(is_long)
        .select("doc_id", *row_keys(), "n_bytes", read.alias("text"))
        .select("doc_id", *ROW_KEYS, "n_bytes", "text", F.explode(starts).alias("chunk"))
        .withColumn("text", F.substring("text", F.col("chunk") * chunk_chars + 1, F.lit(chunk_chars)))
        .select("doc_id", *ROW_KEYS, "n_bytes", "chunk", "text")
        .repartition(*ROW_KEYS, "chunk")
    )
    maps = chunks.mapInArrow(_map_chunks(file), (
        f"doc_id {kind}, row_key_a long, row_key_b long, n_bytes long, chunk int, head string, tokens long, tail string"))
    joined = (
        maps.groupBy("doc_id", *ROW_KEYS, "n_bytes")
        .agg(F.count_if(F.col("chunk") == 0).alias("copies"),
             F.sort_array(F.collect_set(F.struct("chunk", "head", "tokens", "tail"))).alias("maps"))
        .select("doc_id", "n_bytes", "copies", "maps")
        .mapInArrow(_join_maps(file), f"doc_id {kind}, n_bytes long, copies long, n_tokens long")
        .select("doc_id", "n_bytes", "n_tokens", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .drop("col")
    )
    return counted.unionByName(joined).withColumn("over_limit", F.col("n_tokens") > limit)

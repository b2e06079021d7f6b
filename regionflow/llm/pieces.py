"""SentencePiece encoding and decoding, with Viterbi scores shared across common word prefixes.

Each task splits its texts into words at boundaries that no piece can span: before the spaces that
mark a word, and often before punctuation. Processing the distinct words in sorted order traverses
their trie depth first. The forward scores of a prefix stay on a stack for every word that shares
it, so each trie node is scored once.

A unigram model scores a piece by its log probability. A BPE model has merge ranks instead, which
are not additive. Its encoding is the only path on which every pair of adjacent pieces is unchanged
when re-encoded in isolation, so the search scores those transitions 0 and all others negative
infinity. Both produce the same ids as the ``sentencepiece`` library, which is used only to load
the model and normalise text.
"""

import math
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from os.path import commonprefix
from pathlib import Path
from sys import intern

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionflow.llm.arrays import (
    Ragged,
    split_ranges_by_size,
    dictionary_encode_words,
    slice_batches,
)
from regionflow.llm.columns import id_and_text

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Batch limits: the bytes of text per trie, and the number of words expanded to ids at a time.
_TRIE_BYTES = 20 * 2**20
_WORD_CACHE_SIZE = 2**18
# SentencePiece's penalty for an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10
_NO_PIECE = ""
_UNREACHABLE_SCORE = -math.inf
# Below this word length, the traversal backtracks one character at a time.
_LONG_WORD = 64


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, with the word boundary marker replaced by a space.

    ``spellings`` maps each token id to its bytes. ``is_border`` is a lookup table indexed by a
    big-endian byte pair. It is true if the second byte starts a character and no piece contains
    the pair.
    """

    processor: sentencepiece.SentencePieceProcessor
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    spellings: Ragged
    is_border: np.ndarray
    is_bpe: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a unigram or BPE model file. User-defined symbols are treated as ordinary pieces."""
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        ids, byte_ids, token_bytes = {}, [], []
        for token_id in range(len(processor)):
            piece = processor.id_to_piece(token_id).replace(WORD_BOUNDARY_MARKER, " ")
            if processor.is_byte(token_id):
                byte_ids.append(token_id)
                token_bytes.append(bytes([int(piece[1:-1], 16)]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                token_bytes.append(processor.decode([token_id]).encode())
            else:
                ids[piece] = token_id
                token_bytes.append(piece.encode())
        is_boundary = np.arange(2**16) & 0xC0 != 0x80
        is_boundary[
            [256 * a + b for piece in ids for a, b in pairwise(piece.encode())]
        ] = False
        scores = {
            piece: processor.get_score(token_id) for piece, token_id in ids.items()
        }
        flat_bytes = np.frombuffer(b"".join(token_bytes), np.uint8)
        # BPE merge ranks are integers, whereas unigram log probabilities are not.
        is_bpe = all(score.is_integer() for score in scores.values())
        bytes_by_id = Ragged.of_sizes(flat_bytes, [len(token) for token in token_bytes])
        return cls(processor, ids, scores, byte_ids, bytes_by_id, is_boundary, is_bpe)

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, Ragged]]:
        """Encode non-null ``texts`` in chunks, yielding each chunk's row offset and token ids."""
        word_batches = map(
            self._marked_words, slice_batches([pa.record_batch({"text": texts})])
        )
        word_ids, distinct_words = dictionary_encode_words(word_batches)
        order = pc.sort_indices(distinct_words)
        sorted_words = pa.record_batch({"text": distinct_words.take(order)})
        chunks = (
            batch["text"].to_pylist()
            for batch in slice_batches([sorted_words], limit=2**16)
        )
        sorted_encodings = _TrieSearch(self).segment(chain.from_iterable(chunks))
        ids_by_word = sorted_encodings.take(np.argsort(order.to_numpy()))
        for start, stop in split_ranges_by_size(word_ids.sizes, _WORD_CACHE_SIZE):
            ids = word_ids.between(start, stop).expand(ids_by_word)
            yield start, ids if self.byte_ids else self._one_unknown_per_run(ids)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row to text. Out-of-vocabulary ids are treated as the unknown piece."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self.spellings))
        valid_ids = np.where(in_vocab, ids.values, self.processor.unk_id())
        token_bytes = Ragged.of_bytes(self.spellings.to_bytes().take(valid_ids))
        rows = (
            Ragged(token_bytes.values, token_bytes.offsets[ids.offsets])
            .to_bytes()
            .to_pylist()
        )
        prefix = (
            b" "
            if self.processor.normalize("a").startswith(WORD_BOUNDARY_MARKER)
            else b""
        )
        strip_prefix = (
            np.append(valid_ids, 0)[ids.offsets[:-1]] != self.processor.unk_id()
        )
        texts = [
            row.removeprefix(prefix) if strip_prefix[i] else row
            for i, row in enumerate(rows)
        ]
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _marked_words(self, batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
        """Normalise and split texts, returning the words (with markers) and the count per text."""
        raw = batch["text"].cast(pa.binary()).to_pylist()
        marker = WORD_BOUNDARY_MARKER.encode()
        normalised = [
            self.processor.normalize(text).replace(marker, b" ") for text in raw
        ]
        text_bytes = Ragged.of_bytes(pa.array(normalised, pa.binary()))
        is_boundary = np.ones(len(text_bytes.values) + 1, bool)
        byte_pairs = (
            text_bytes.values[:-1].astype(np.uint16) << 8 | text_bytes.values[1:]
        )
        is_boundary[1:-1] = self.is_border.take(byte_pairs)
        is_boundary[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = Ragged(text_bytes.values, boundaries).to_bytes().view(pa.string())
        return words, np.diff(np.searchsorted(boundaries, text_bytes.offsets))

    def _one_unknown_per_run(self, ids: Ragged) -> Ragged:
        is_unknown = ids.values == self.processor.unk_id()
        return ids.where(~(is_unknown & np.roll(is_unknown, 1)) | (ids.places() == 0))


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each document, without a shuffle.

    Returns ``doc_id``, ``ids``, ``n_tokens`` and ``round_trips``, which is true if decoding the ids
    reproduces the text. It is false if normalisation changes the text, or if the text contains the
    word boundary marker U+2581, which decodes to a space.

    Null text is treated as empty and produces no ids. Texts and words may be any length, and ties
    are broken in favour of the longer final piece. Null document ids and duplicate rows pass
    through, other columns are ignored, and empty input gives an empty result.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, limit=_TRIE_BYTES):
            for start, ids in model.encode(batch["text"]):
                rows = batch.slice(start, len(ids))
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "ids": ids.to_lists(),
                        "n_tokens": ids.sizes,
                        "round_trips": pc.equal(model.decode(ids), rows["text"]),
                    }
                )

    texts = id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))
    schema = "doc_id long, ids array<int>, n_tokens long, round_trips boolean"
    return texts.mapInArrow(encode_batches, schema)


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` without a shuffle, returning ``doc_id`` and ``text``.

    Null arrays, null ids and control ids produce no text. Out-of-vocabulary ids decode to the
    unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = Ragged.of_lists(batch["ids"])
            for start, stop in split_ranges_by_size(ids.sizes, _WORD_CACHE_SIZE):
                texts = model.decode(ids.between(start, stop))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][start:stop], "text": texts}
                )

    token_ids = encoded.select(
        F.col("doc_id").cast("long"), F.array_compact("ids").alias("ids")
    )
    return token_ids.mapInArrow(decode_batches, "doc_id long, text string")


class _TrieSearch:
    """Viterbi search over a trie of words, with cached transitions and arc scores."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.beginnings = {
            piece[:end] for piece in model.ids for end in range(len(piece) + 1)
        }
        self.unknown_score = (
            0 if model.is_bpe else min(model.scores.values()) - _UNKNOWN_PENALTY
        )
        self.steps: dict[str, tuple[str, list]] = {}
        self.arc_scores: dict[str, dict[str, float]] = {}

    def segment(self, sorted_words: Iterable[str]) -> Ragged:
        """Return the token ids of the best segmentation of each word."""
        # One node per depth: (best path score, last piece, that piece's ids, backpointer to the
        # node where it starts, longest suffix so far that is a prefix of some piece).
        root = (0.0, _NO_PIECE, (), None, "")
        stack = [root]
        steps = self.steps
        ids = array("i")
        offsets = array("q", [0])
        prev_word = ""
        for word in sorted_words:
            depth = len(prev_word)
            while not word.startswith(prev_word):
                depth = (
                    depth - 1
                    if depth < _LONG_WORD
                    else len(commonprefix([word, prev_word]))
                )
                prev_word = prev_word[:depth]
            del stack[depth + 1 :]
            node = stack[depth]
            for character in word[depth:]:
                suffix = node[4] + character
                suffix, arcs = steps.get(suffix) or self._step(suffix)
                best_score = _UNREACHABLE_SCORE
                for piece, stack_offset, piece_ids, score_cache in arcs:
                    prev_node = stack[stack_offset]
                    score = score_cache.get(prev_node[1])
                    if score is None:
                        score = score_cache[prev_node[1]] = self._arc_score(
                            prev_node[1], piece
                        )
                    score += prev_node[0]
                    if score > best_score:
                        best_score = score
                        node = (score, piece, piece_ids, prev_node, suffix)
                        # Zero is the maximum possible score, so stop early.
                        if not score:
                            break
                stack.append(node)
            path = []
            while node is not root:
                path += node[2]
                node = node[3]
            path.reverse()
            ids.fromlist(path)
            offsets.append(len(ids))
            prev_word = word
        return Ragged(np.asarray(ids), np.asarray(offsets))

    def _step(self, text: str) -> tuple[str, list]:
        """Compute and cache the transition for ``text``.

        Returns its longest suffix that is a prefix of some piece, and an arc for each piece that
        ``text`` ends with.
        """
        suffixes = [text[start:] for start in range(len(text) + 1)]
        model = self.model
        matches = [
            (suffix, [model.ids[suffix]]) for suffix in suffixes if suffix in model.ids
        ]
        if text[-1] not in model.ids:
            # Paths are reconstructed backwards, so store the byte fallback ids in reverse order.
            byte_ids = [
                model.byte_ids[byte]
                for byte in text[-1].encode()[::-1]
                if model.byte_ids
            ]
            matches.append((_NO_PIECE, byte_ids or [model.processor.unk_id()]))
        arcs = [
            (
                intern(piece),
                -(len(piece) or 1),
                ids,
                self.arc_scores.setdefault(piece, {}),
            )
            for piece, ids in matches
        ]
        self.steps[text] = (
            next(suffix for suffix in suffixes if suffix in self.beginnings),
            arcs,
        )
        return self.steps[text]

    def _arc_score(self, prev_piece: str, piece: str) -> float:
        if not piece:
            return self.unknown_score
        if not self.model.is_bpe:
            return self.model.scores[piece]
        expected = [prev_piece, piece] if prev_piece else [piece]
        return (
            0.0 if self._merged(prev_piece + piece) == expected else _UNREACHABLE_SCORE
        )

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges to two concatenated pieces, best rank first and leftmost on ties."""
        symbols = list(text)
        get_rank = self.model.scores.get
        ranks = [
            get_rank(left + right, _UNREACHABLE_SCORE)
            for left, right in pairwise(symbols)
        ]
        while ranks and (best_rank := max(ranks)) > _UNREACHABLE_SCORE:
            i = ranks.index(best_rank)
            symbols[i] += symbols.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank(symbols[i - 1] + symbols[i], _UNREACHABLE_SCORE)
            if i < len(ranks):
                ranks[i] = get_rank(symbols[i] + symbols[i + 1], _UNREACHABLE_SCORE)
        return symbols

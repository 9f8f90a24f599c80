"""Batch tokenization and sentence boundary detection.

Most words in a corpus repeat, and BPE is slow. If a tokenizer lowercases, drops whitespace and uses
an end-of-word suffix, a text's token ids are the concatenation of its words' ids. Each worker thus
encodes a word once and caches the result, regardless of case and trailing punctuation.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Maximum cache size, to bound worker memory. Uncached words are encoded again.
REMEMBERED_WORDS = 1 << 20
WORDS_PER_CALL = 256

# Letters that normalization only lowercases, one to one. Other words take the slow path.
_PLAIN_WORD_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+"
# ASCII punctuation, except characters that may start a contraction or a special token.
_TRAILING_PUNCTUATION_PATTERN = r"[!-&(-/:;=-@[-`{-~]*"
# Whitespace to the tokenizer but a word to an ASCII split, so it marks a line end without a token.
_LINE_SEPARATOR = "\N{LINE SEPARATOR}"
_SENTENCE_END_PATTERN = f"[.!?…。！？{_LINE_SEPARATOR}][\"')\\]»”’]*$"
_PROBE_TEXT = "Two  WÖRDS,\tit's Ёж!? 42\nunheardof lines. "


class WordTokenizer:
    """A caching tokenizer, serialized by value so executors don't need its ``tokenizers`` file.

    ``path`` defaults to ``word_bpe_49k.json`` in the ``TOKENIZER_DIR`` directory.
    """

    def __init__(self, path: str | None = None):
        path = path or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        self.tokenizer = Tokenizer.from_file(str(path))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = pa.array([], pa.string())
        self.word_ids = pa.array([], pa.list_(pa.uint32()))
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.ends_word = np.array([token.endswith(suffix or "") for token in tokens])
        expected_ids = self.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if not suffix or self.encode(pa.array([_PROBE_TEXT]), 0)[0].tolist() != [
            *expected_ids,
            0,
        ]:
            raise ValueError(f"{path} cannot be applied word by word")

    def encode(
        self, texts: pa.Array, eos_id: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids (``eos_id`` after each text), text offsets and sentence end offsets."""
        split = pc.ascii_split_whitespace(
            pc.replace_substring(texts, "\n", f" {_LINE_SEPARATOR} ")
        )
        words = pc.dictionary_encode(split.flatten())
        encoded = self._ids_of(words.dictionary.cast(pa.string())).take(words.indices)
        word_offsets = encoded.offsets.to_numpy()
        first_word_indices = split.offsets.to_numpy()
        text_offsets = word_offsets[first_word_indices]
        ids = np.insert(encoded.flatten().to_numpy(), text_offsets[1:], eos_id)

        is_sentence_end = pc.match_substring_regex(
            words.dictionary, _SENTENCE_END_PATTERN
        ).take(words.indices)
        last_word_indices = np.flatnonzero(
            is_sentence_end.to_numpy(zero_copy_only=False)
        )
        rows = np.searchsorted(first_word_indices, last_word_indices, "right") - 1
        end_offsets = word_offsets[last_word_indices + 1]
        is_interior = (end_offsets > text_offsets[rows]) & (
            end_offsets < text_offsets[rows + 1]
        )
        return (
            ids,
            text_offsets + np.arange(len(text_offsets)),
            (end_offsets + rows)[is_interior],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Encode distinct ``words``, splitting plain words from their trailing punctuation."""
        stems, tails = pc.extract_regex(
            words,
            f"^(?P<stem>{_PLAIN_WORD_PATTERN})(?P<tail>{_TRAILING_PUNCTUATION_PATTERN})$",
        ).flatten()
        part_arrays = [pc.coalesce(pc.utf8_lower(stems), words), tails.fill_null("")]
        parts = pc.dictionary_encode(pa.concat_arrays(part_arrays))
        interleaved_indices = parts.indices.to_numpy().reshape(2, -1).ravel("F")
        ids = self._recall(parts.dictionary).take(interleaved_indices)
        return pa.ListArray.from_arrays(ids.offsets.to_numpy()[::2], ids.values)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct ``words``, encoding only the cache misses."""
        # Hashing the few requested words and probing with the many cached ones uses less memory.
        matches = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.array(
            pc.match_substring_regex(words.take(misses), f"^{_PLAIN_WORD_PATTERN}$"),
            bool,
        )
        plain_words = words.take(misses[is_plain])
        other_words = words.take(misses[~is_plain])
        cache_indices[np.append(misses[is_plain], misses[~is_plain])] = len(
            self.words
        ) + np.arange(len(misses))
        encoded = [
            *map(self._encode_plain, _iter_word_batches(plain_words)),
            *map(self._encode_any, _iter_word_batches(other_words)),
        ]
        word_ids = pa.concat_arrays([self.word_ids, *encoded])
        # Frequent words tend to appear first, so keep the oldest entries when the cache is full.
        self.words = pa.concat_arrays([self.words, plain_words, other_words])[
            :REMEMBERED_WORDS
        ]
        self.word_ids = word_ids[:REMEMBERED_WORDS]
        return word_ids.take(cache_indices)

    def _encode_plain(self, words: list[str]) -> pa.Array:
        """Encode as one text without offsets (2x faster). Each word has one end-of-word token."""
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        (encoding,) = self.tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        return pa.ListArray.from_arrays(
            np.append(0, np.flatnonzero(self.ends_word[ids]) + 1), ids
        )

    def _encode_any(self, words: list[str]) -> pa.Array:
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, np.array(encoding.ids, np.uint32))


def _iter_word_batches(words: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(words), WORDS_PER_CALL):
        yield words.slice(start, WORDS_PER_CALL).to_pylist()

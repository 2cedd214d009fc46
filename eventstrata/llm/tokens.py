"""Encode batches of texts as token ids, tokenizing each distinct word only once."""

import os
from dataclasses import dataclass
from itertools import batched, chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from eventstrata.llm.arrays import to_binary_array, get_byte_buffers

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 4096

# The tokenizer's overhead is higher per text than per word. Words with no digits and only leading
# whitespace are therefore concatenated into texts, with a digit after each as a delimiter.
_JOINABLE_WORD_PATTERN = r"^[ \n]+[^\pN\pZ\pC]+$"
_WORD_DELIMITER = " 7"
_WORDS_PER_TEXT = 64

# Most words are a space followed by Latin letters. Normalising and pre-tokenizing such a word takes
# longer than encoding it, even though it only amounts to a per-character translation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PLAIN_WORD_PATTERN = f"^ [{_LETTERS}]+$"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True)
class PreTokenizedTexts:
    """Texts split into dictionary-encoded words, each including its leading whitespace.

    Text n consists of `distinct[codes[offsets[n]:offsets[n + 1]]]`.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def cut_words(texts: pa.Array | pa.ChunkedArray) -> PreTokenizedTexts:
    """Split texts before each whitespace run and between a letter and a following "." or ","."""
    data, offsets = get_byte_buffers(texts)
    is_space = (data == 0x20) | (data == 0x0A)
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_space[1:] & (data[:-1] > 0x20) | is_punctuation[1:] & is_letter[:-1]
    )
    # All non-ASCII whitespace has these UTF-8 lead bytes and may already have started the run.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= data[:-2] - np.uint8(0xE1) > 2
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    dict_array = to_binary_array(data, boundaries).dictionary_encode()
    distinct_words = dict_array.dictionary.cast(pa.string())
    return PreTokenizedTexts(
        distinct_words,
        dict_array.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


class CachingEncoder:
    """A wrapper around a `tokenizers` tokenizer that caches token ids by word.

    The output matches whole-text encoding for any tokenizer that splits texts where `cut_words`
    does, as common byte-level tokenizers do. Other tokenizers are rejected. Special token strings
    are treated as ordinary text. Broadcast the encoder so each worker reuses its cache across tasks.
    """

    _PROBE = "Two  words, it's\n\nsaid.. (3.5)  naïve,\tend <|endoftext|> "

    def __init__(self, path: str | Path, end_id: int, max_cache_bytes: int = 48 << 20):
        self.end_id = end_id
        self._memory_bytes = max_cache_bytes
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], _TOKEN_IDS_TYPE)}
        )
        self._spellings = _spellings(self._tokenizer)
        probe_ids, _ = self.encode(cut_words(pa.array([self._PROBE])))
        if probe_ids[:-1].tolist() != self._tokenize([self._PROBE])[0]:
            raise ValueError(
                f"{path} does not encode the words of a text independently"
            )

    def encode(self, words: PreTokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the text offsets."""
        ids_per_word = self._ids_of(words.distinct).take(words.codes)
        offsets = ids_per_word.offsets.to_numpy()[words.offsets]
        token_ids = np.insert(ids_per_word.values.to_numpy(), offsets[1:], self.end_id)
        return token_ids, offsets + np.arange(len(offsets))

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        word_indices = (
            pc.index_in(self._known["word"], value_set=distinct_words)
            .fill_null(-1)
            .to_numpy()
        )
        cache_hits = np.flatnonzero(word_indices >= 0)
        cache_rows = np.full(len(distinct_words), -1)
        cache_rows[word_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_rows < 0)
        is_plain = _matches_pattern(
            distinct_words.take(cache_misses), _PLAIN_WORD_PATTERN
        ) & bool(self._spellings)
        remaining_misses = cache_misses[~is_plain]
        is_joinable = _matches_pattern(
            distinct_words.take(remaining_misses), _JOINABLE_WORD_PATTERN
        )
        indices_by_encoder = {
            self._respelled: cache_misses[is_plain],
            self._jointly: remaining_misses[is_joinable],
            self._singly: remaining_misses[~is_joinable],
        }
        encoded_chunks = [
            encode_fn(
                distinct_words.take(
                    indices[start : start + _WORDS_PER_CALL]
                ).to_pylist()
            )
            for encode_fn, indices in indices_by_encoder.items()
            for start in range(0, len(indices), _WORDS_PER_CALL)
        ]
        cache_misses = np.concatenate(list(indices_by_encoder.values()))
        cache_rows[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        new_entries = pa.table(
            {
                "word": distinct_words.take(cache_misses),
                "ids": pa.chunked_array(encoded_chunks, _TOKEN_IDS_TYPE),
            }
        )
        updated_cache = pa.concat_tables([self._known, new_entries]).combine_chunks()
        # Frequent words appear early, so a full cache stops growing instead of evicting entries.
        if updated_cache.nbytes <= self._memory_bytes:
            self._known = updated_cache
        return updated_cache["ids"].take(cache_rows).combine_chunks()

    def _respelled(self, words: list[str]) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        tokenized_words = (tokenize(word.translate(self._spellings)) for word in words)
        return pa.array(
            [[token.id for token in tokens] for tokens in tokenized_words],
            _TOKEN_IDS_TYPE,
        )

    def _jointly(self, words: list[str]) -> pa.Array:
        texts = [
            _WORD_DELIMITER.join([*batch, ""])
            for batch in batched(words, _WORDS_PER_TEXT)
        ]
        delimiter_ids, *encoded = self._tokenize([_WORD_DELIMITER, *texts])
        token_ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        word_ends = np.flatnonzero(np.isin(token_ids, delimiter_ids))
        if len(delimiter_ids) != 1 or len(word_ends) != len(words):
            return self._singly(words)
        offsets = np.append(0, word_ends - np.arange(len(word_ends))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(token_ids, word_ends))

    def _singly(self, words: list[str]) -> pa.Array:
        return pa.array(self._tokenize(words), _TOKEN_IDS_TYPE)

    def _tokenize(self, texts: list[str]) -> list[list[int]]:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # This setting is lost when the tokenizer is serialised to a worker.
        self._tokenizer.encode_special_tokens = True
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table equivalent to normalising and pre-tokenizing a plain word.

    Returns an empty table if the tokenizer does more to such words than translate each character.
    """

    def pre_tokenize(text: str) -> list[str]:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or not all(
        token.special for token in added_tokens
    ):
        return {}
    table = {
        ord(character): "".join(pre_tokenize(character)) for character in f" {_LETTERS}"
    }
    bigram_probe = " " + "".join(chain.from_iterable(product(_LETTERS, repeat=2)))
    return (
        table if pre_tokenize(bigram_probe) == [bigram_probe.translate(table)] else {}
    )


def _matches_pattern(words: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(words, pattern).to_numpy(False)

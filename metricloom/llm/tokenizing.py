"""Batch text encoding with the `tokenizers` library, caching the token ids of repeated words."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from metricloom.llm import batches

# Latin-1 letters and trailing punctuation. Normalization never combines or reorders these.
_LETTERS = "".join(
    c for c in map(chr, [*range(0x41, 0x7B), *range(0xC0, 0x100)]) if c.isalpha()
)
_PUNCTUATION = ".,!?;:"

# Maximum number of words whose token ids are cached per task.
_WORD_CACHE_SIZE = 1_000_000

_PROBE_TEXT = (
    f" {_LETTERS}. One  probe,\tof\r\nit's 12 34 - (café)\x0b\x0cWORDS?!; end: \n"
)


def build_text_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    """Return a function that maps texts to token ids without special tokens, truncation or padding.

    A tokenizer that drops whitespace, ignores case and splits on punctuation encodes a word the
    same way in any context, so it is run word by word with a cache. Others encode whole texts.
    """
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_uncached(texts: pa.Array) -> pa.Array:
        return _to_id_list_array(
            _encode_text(tokenizer, text) for text in texts.to_pylist()
        )

    if tokenizer.normalizer and tokenizer.pre_tokenizer:
        word_encoder = _WordEncoder(tokenizer)
        probe = pa.array([_PROBE_TEXT])
        if word_encoder.encode(probe) == encode_uncached(probe):
            return word_encoder.encode
    return encode_uncached


class _WordEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._model_letters = {
            ord(letter): self._model_input(letter) for letter in _LETTERS
        }
        self._known = pa.array([], pa.string())
        self._known_ids = _to_id_list_array([])

    def encode(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return batches.concatenate_lists(ids, batches.list_offsets(word_lists))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, splitting simple ones like `Word,` into `word` and `,` before the lookup."""
        is_simple = pc.match_substring_regex(
            words, f"^[{_LETTERS}]+[{_PUNCTUATION}]{{0,3}}$"
        )
        stems = pc.if_else(
            is_simple, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
        )
        punctuation = pc.if_else(is_simple, pc.utf8_ltrim(words, _LETTERS), "")
        interleaved_indices = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        ids = self._look_up(pa.concat_arrays([stems, punctuation])).take(
            interleaved_indices
        )
        return batches.concatenate_lists(ids, np.arange(0, len(ids) + 1, 2))

    def _look_up(self, words: pa.Array) -> pa.Array:
        num_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._known_ids, self._tokenize(encoded.dictionary[num_cached:])]
        )
        self._known, self._known_ids = (
            encoded.dictionary[:_WORD_CACHE_SIZE],
            ids[:_WORD_CACHE_SIZE],
        )
        return ids.take(encoded.indices[num_cached:])

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Tokenize words. An alphabetic word is one pre-token, so it goes directly to the model."""
        alpha_mask = pc.match_substring_regex(words, f"^[{_LETTERS}]+$")
        columns = (
            array.to_numpy(zero_copy_only=False).tolist()
            for array in (words, alpha_mask)
        )
        return _to_id_list_array(
            (
                [
                    token.id
                    for token in self._model.tokenize(
                        word.translate(self._model_letters)
                    )
                ]
                if is_alpha
                else _encode_text(self._tokenizer, word)
            )
            for word, is_alpha in zip(*columns, strict=True)
        )

    def _model_input(self, text: str) -> str:
        normalized = self._tokenizer.normalizer.normalize_str(text)
        return "".join(
            piece
            for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _to_id_list_array(id_lists: Iterable[list[int]]) -> pa.Array:
    ids, sizes = [], []
    for id_list in id_lists:
        ids += id_list
        sizes.append(len(id_list))
    return batches.list_array(np.array(ids, np.uint32), batches.sizes_to_offsets(sizes))

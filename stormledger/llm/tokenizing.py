"""Encode texts to token ids with the tokenizers library, encoding each distinct word only once where possible."""

import string
from collections.abc import Callable
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stormledger.llm.texts import WordCache, lengths_to_offsets

WORDS_PER_CALL = 256

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_LATIN_WORD_PATTERN = r"\A[A-Za-zÀ-ÖØ-öø-ÿ]+\z"
_PROBE_TEXT = " It's 12.5\tmiles  away,\n\nNEAR the <b>Café's door-\r\nway?! Déjà. "


def build_text_encoder(
    definition: str, by_word: bool
) -> Callable[[pa.Array], pa.ListArray]:
    """Build a text-to-token-ids function from a tokenizer's JSON ``definition``. No special tokens are added."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not by_word:
        return partial(_encode_texts, tokenizer)

    cache = WordCache(partial(_encode_words, tokenizer))
    reserved_chars = {
        char
        for token in tokenizer.get_added_tokens_decoder().values()
        for char in token.content
    }
    punctuation = "".join(set(string.punctuation) - reserved_chars)
    normalized = tokenizer.normalizer and tokenizer.normalizer.normalize_str(
        string.ascii_uppercase
    )

    def encode(texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        part_ids = cache(
            _split_stems_and_punctuation(
                dict_encoded.dictionary,
                punctuation,
                fold_case=normalized == string.ascii_lowercase,
            )
        )
        ids = pa.ListArray.from_arrays(part_ids.offsets[::2], part_ids.values).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    return encode


def validate_per_word_encoding(definition: str) -> None:
    """Raise if per-word and whole-text encoding differ on a probe of spacing, case, punctuation and special tokens."""
    special_tokens = [
        token.content
        for token in Tokenizer.from_str(definition).get_added_tokens_decoder().values()
    ]
    probe = pa.array(
        [_PROBE_TEXT, *(f"a{token}. {token.upper()}" for token in special_tokens)]
    )
    if build_text_encoder(definition, by_word=True)(probe) != build_text_encoder(
        definition, by_word=False
    )(probe):
        raise ValueError(
            "this tokenizer's ids depend on what surrounds a word, so it can't encode by word"
        )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.to_pylist()
    )
    return pa.array(
        [np.array(encoding.ids, np.uint32) for encoding in encodings], _TOKEN_IDS_TYPE
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode words in batches to reduce call overhead, then use token offsets to split the ids by word."""
    encoded = [pa.array([], _TOKEN_IDS_TYPE)]
    for start in range(0, len(words), WORDS_PER_CALL):
        batch = words[start : start + WORDS_PER_CALL]
        encoding = tokenizer.encode(
            "  ".join(batch.to_numpy(zero_copy_only=False)), add_special_tokens=False
        )
        word_boundaries = lengths_to_offsets(pc.utf8_length(batch).to_numpy() + 2) - 1
        offsets = np.searchsorted(
            np.fromiter(map(itemgetter(0), encoding.offsets), np.int64), word_boundaries
        )
        encoded.append(
            pa.ListArray.from_arrays(
                offsets.astype(np.int32), np.array(encoding.ids, np.uint32)
            )
        )
    return pa.concat_arrays(encoded)


def _split_stems_and_punctuation(
    words: pa.Array, punctuation: str, fold_case: bool
) -> pa.Array:
    """Split each word into a stem and trailing punctuation, so that "Word," and "word." can share a stem.

    Anything other than a plain Latin word is left intact, with an empty second part.
    """
    stems = pc.ascii_rtrim(words, punctuation)
    is_latin_word = pc.match_substring_regex(stems, _LATIN_WORD_PATTERN)
    words = (
        pc.if_else(is_latin_word, pc.ascii_lower(words), words) if fold_case else words
    )
    offsets = np.repeat(lengths_to_offsets(pc.binary_length(words).to_numpy()), 2)[
        :-1
    ].astype(np.int32)
    offsets[1::2] += pc.if_else(
        is_latin_word, pc.binary_length(stems), pc.binary_length(words)
    ).to_numpy()
    return pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), words.buffers()[2]
    )

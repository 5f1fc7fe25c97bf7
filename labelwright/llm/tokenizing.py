"""Tokenize text with a ``tokenizers`` vocabulary, caching token ids so each distinct word is encoded only once."""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from labelwright.llm.arrays import to_list_array, counts_to_offsets

REMEMBERED_BYTES = 48 << 20
WORDS_PER_CALL = 512

# Latin letters, which remain letters under Unicode normalization, and punctuation that commonly follows a word.
PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
TRAILING_PUNCTUATION = ".,;:!?#$%&*)"

# Pipeline steps as they appear in a tokenizer config. These normalizers do not depend on neighboring words.
LOWERCASE_NORMALIZER = {"type": "Lowercase"}
LOCAL_NORMALIZERS = (
    LOWERCASE_NORMALIZER,
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# These pre-tokenizers drop all whitespace and split letters from trailing punctuation.
PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "BertPreTokenizer"},
    {
        "type": "Split",
        "pattern": {"Regex": PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
# These pre-tokenizers process each piece from an earlier step independently of its position.
SUBWORD_PRE_TOKENIZERS = ("ByteLevel", "Digits", "Punctuation", "Split")


class TextEncoder:
    """Encoder that returns the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    If ``encodes_words_independently`` holds for the tokenizer, a text is encoded by concatenating the ids of its
    words and punctuation. These are stored in a size-bounded cache, which affects performance but not the output.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = pa.array([], pa.string())
        self.word_ids = pa.array([], pa.list_(pa.uint32()))
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self.by_word = encodes_words_independently(json.loads(definition))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return (
            self._encode_by_word(texts)
            if self.by_word
            else self._encode_texts(texts.to_pylist())
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        return _word_by_word(
            texts, lambda words: _word_by_word(_normalize_words(words), self._look_up)
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self.words.nbytes + self.word_ids.nbytes > REMEMBERED_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            self.words, self.word_ids = (
                self.words[: len(self.words) // 2],
                self.word_ids[: len(self.words) // 2],
            )
        input_indices = pc.index_in(self.words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[input_indices] = np.arange(len(input_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        misses = misses[
            pc.sort_indices(pc.utf8_is_alpha(words.take(misses))).to_numpy()
        ]
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        new_words = words.take(misses)
        batches = (
            new_words[start : start + WORDS_PER_CALL].to_pylist()
            for start in range(0, len(new_words), WORDS_PER_CALL)
        )
        word_ids = pa.concat_arrays([self.word_ids, *map(self._encode_words, batches)])
        self.words, self.word_ids = pa.concat_arrays([self.words, new_words]), word_ids
        return word_ids.take(cache_indices[:-1])

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        # Offset tracking is expensive, so skip it when each word produces exactly one end-of-word token.
        if all(map(str.isalpha, words)):
            (encoding,) = self.tokenizer.encode_batch_fast(
                [" ".join(words)], add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.uint32)
            if len(word_ends := np.flatnonzero(self.ends_word[ids])) == len(words):
                return to_list_array(ids, np.diff(word_ends, prepend=-1))
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(np.array(encoding.ids, np.uint32), counts)

    def _encode_texts(self, texts: list[str]) -> pa.ListArray:
        ids = [
            np.array(
                self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )
            for text in texts
        ]
        return pa.array(ids, pa.list_(pa.uint32()))


def encodes_words_independently(config: dict) -> bool:
    """Return whether a tokenizer config makes a word's ids independent of case, whitespace and neighboring words.

    Returns False if any step is not known to be safe, in which case whole texts are encoded instead.
    """
    normalizers = _flatten_steps(config.get("normalizer"), "normalizers")
    first_step, *later_steps = _flatten_steps(
        config.get("pre_tokenizer"), "pretokenizers"
    ) or [None]
    return (
        LOWERCASE_NORMALIZER in normalizers
        and all(step in LOCAL_NORMALIZERS for step in normalizers)
        and first_step in WORD_PRE_TOKENIZERS
        and all(step["type"] in SUBWORD_PRE_TOKENIZERS for step in later_steps)
        and not config["model"].get("dropout")
        and all(
            _is_split_safe(token["content"]) for token in config.get("added_tokens", ())
        )
    )


def _flatten_steps(step: dict | None, members: str) -> list[dict]:
    """Flatten a tokenizer step into a list, expanding each sequence into the steps under its ``members`` key."""
    if step and step["type"] == "Sequence":
        return [
            leaf for child in step[members] for leaf in _flatten_steps(child, members)
        ]
    return [step] if step else []


def _is_split_safe(added_token: str) -> bool:
    """Return whether an added token is compatible with per-word encoding.

    Added tokens are matched first, so they must not span words or occur in a word that ``_normalize_words`` changes.
    """
    other_chars = [
        char
        for char in added_token
        if not char.isalpha() and char not in TRAILING_PUNCTUATION
    ]
    return bool(other_chars) and not any(map(str.isspace, other_chars))


def _word_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Split texts on whitespace, apply ``encode`` to the distinct words, and reassemble each text's token ids."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.values.dictionary_encode()
    ids = encode(words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(word_lists.offsets), ids.values)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase the ASCII letters in plain Latin words and insert a space before their trailing punctuation."""
    stems = pc.ascii_rtrim(words, TRAILING_PUNCTUATION)
    is_plain = pc.match_substring_regex(stems, PLAIN_WORD)
    has_punctuation = pc.and_not(is_plain, pc.equal(stems, words))
    lowercased = pc.if_else(is_plain, pc.ascii_lower(words), words)
    spaced = pc.replace_substring_regex(
        lowercased.filter(has_punctuation), f"[{TRAILING_PUNCTUATION}]+", r" \0"
    )
    return pc.replace_with_mask(lowercased, has_punctuation, spaced)


def append_end_ids(ids: pa.ListArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text and return the flattened ids and the resulting token count per text."""
    counts = ids.value_lengths().to_numpy()
    return (
        np.insert(ids.flatten().to_numpy(), counts_to_offsets(counts)[1:], end_id),
        counts + 1,
    )

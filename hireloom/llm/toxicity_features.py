"""Vectorized extraction of dense toxicity features from batches of full-length texts.

Texts are tokenized on whitespace and punctuation. Overlong tokens and tokens in scripts without
spaces are split into character n-grams, so every part of a text is covered by a short term.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hireloom.llm.arrays import (
    lengths_to_offsets,
    distinct,
    owners,
    find_indices,
    concat_ranges,
    run_length_encode,
)

FEATURES = (
    "insult_density",
    "lexicon_density",
    "strong_lexicon_density",
    "distinct_strong_words",
    "strongest_word",
    "stem_density",
    "strongest_stem",
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_insult_rate",
)

# Common English insults and profanities. Corpus-specific terms, in any language, are learned from the labels.
INSULTS = (
    "asshole bastard bitch crap cretin dumb dumbass fool fuck fucking idiot idiots imbecile jerk "
    "loser losers moron morons pathetic scum shit stupid worthless"
).split()
# Second-person pronouns of English, German, French, Spanish and Korean.
SECOND_PERSON = (
    "you your you're yours yourself u ur du dich dir dein deine euch tu toi ton vous votre "
    "tú usted ustedes tus 너 너는 네가 니가 당신 당신은"
).split()
# A word counts as directed at someone if a second-person pronoun is at most this many words away.
PROXIMITY_WORDS = 5
# A lexicon word is strong if, with high confidence, at least this fraction of the texts containing it is toxic.
STRONG_WEIGHT_THRESHOLD = 0.5
STEM_CHARACTERS = 5
MAX_WORD_LENGTH = 32

_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…–—、。，；：！？"
_OBFUSCATED = r"\pL[0-9@$*!#]+\pL|^[0-9$]\pL{3}|^(\pL[.*_-]){2,}\pL|aaa|eee|iii|ooo|uuu"
# Punctuation that always ends a word. Dots and dashes can obfuscate a word, so they only split longer parts.
_WORD_DELIMITERS = r""",;:?/\\|()\[\]{}<>"&+=~…–—、。，；：！？"""
_WORD_END = re.compile(
    rf"(?<=[{_WORD_DELIMITERS}])(?=[\w$])|(?:(?<=\w\w[._-])|(?<=[\w!]{{3}}!)|(?<=\.\.))(?=\w\w)"
)
# Thai, kana and Chinese characters.
_UNSPACED_SCRIPTS = re.compile("[\u0e01-\u0e5b\u3041-\u30ff\u4e00-\u9fff]")
_NEEDS_SPLIT_PATTERN = rf"[{_WORD_DELIMITERS}.!_-][\pL\pN$]|.{{{MAX_WORD_LENGTH + 1}}}|{_UNSPACED_SCRIPTS.pattern}"
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", ".*_-#")


@dataclass(frozen=True)
class Lexicon:
    """Learned words and stems (suffixed with `*`), with one column of `weights` per label view."""

    terms: pa.Array
    weights: np.ndarray


class _TokenizedTexts:
    """A tokenized batch of texts, dictionary-encoded so that each distinct token is processed once."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.utf8_split_whitespace(
            pc.utf8_trim_whitespace(texts.fill_null(""))
        )
        encoded = token_lists.flatten().dictionary_encode()
        self.spellings, self.spelling_of, words_per_token = _split_tokens(encoded)
        self.counts = np.diff(
            lengths_to_offsets(words_per_token)[
                lengths_to_offsets(token_lists.value_lengths().to_numpy())
            ]
        )
        self.text_of = owners(self.counts)
        stripped = pc.utf8_rtrim(pc.utf8_lower(self.spellings), _PUNCTUATION)
        stripped = pc.utf8_ltrim(stripped, _PUNCTUATION.replace("$", ""))
        self.obfuscated = pc.match_substring_regex(stripped, _OBFUSCATED)
        normalized = [
            _normalize_word(word)
            for word in stripped.filter(self.obfuscated).to_pylist()
        ]
        self.plain = pc.replace_with_mask(
            stripped, self.obfuscated, pa.array(normalized, stripped.type)
        )
        self.stems = pc.utf8_replace_slice(self.plain, STEM_CHARACTERS, 1 << 30, "*")

    def where(self, mask: pa.Array | np.ndarray) -> np.ndarray:
        """Return the positions of the words whose spelling is selected by `mask`."""
        return np.flatnonzero(np.asarray(mask)[self.spelling_of])

    def rate(
        self, positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the fraction of each text's words that are at `positions`, optionally weighted."""
        return np.bincount(
            self.text_of[positions], weights, len(self.counts)
        ) / np.maximum(self.counts, 1)

    def greatest(self, positions: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the maximum weight at `positions` for each text."""
        max_weights = np.zeros(len(self.counts))
        np.maximum.at(max_weights, self.text_of[positions], weights)
        return max_weights

    def look_up(
        self, terms: pa.Array, lexicon: Lexicon, views: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the position, lexicon index and weight of each word whose term is in the lexicon."""
        lexicon_indices = find_indices(lexicon.terms.cast(terms.type), terms)
        positions = self.where(lexicon_indices >= 0)
        lexicon_indices = lexicon_indices[self.spelling_of[positions]]
        return (
            positions,
            lexicon_indices,
            lexicon.weights[lexicon_indices, views[self.text_of[positions]]],
        )

    def near(self, positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the `positions` within `PROXIMITY_WORDS` of any of `targets` in the same text."""
        shifted, shifted_targets = (
            indices + self.text_of[indices] * PROXIMITY_WORDS
            for indices in (positions, targets)
        )
        start, end = np.searchsorted(
            shifted_targets, [shifted - PROXIMITY_WORDS, shifted + PROXIMITY_WORDS + 1]
        )
        return positions[end > start]


def _split_tokens(
    tokens: pa.DictionaryArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split whitespace-delimited tokens into words.

    Return the vocabulary, the vocabulary index of each word, and the word count of each token.
    """
    vocabulary = tokens.dictionary
    token_ids = tokens.indices.to_numpy()
    split_ids = np.flatnonzero(
        pc.match_substring_regex(vocabulary, _NEEDS_SPLIT_PATTERN)
    )
    split_words = [
        pa.array(_iter_words(token), vocabulary.type)
        for token in vocabulary.take(split_ids).to_pylist()
    ]
    starts = np.arange(len(vocabulary))
    sizes = np.ones(len(vocabulary), np.int32)
    sizes[split_ids] = list(map(len, split_words))
    starts[split_ids] = len(vocabulary) + lengths_to_offsets(sizes[split_ids])[:-1]
    return (
        pa.concat_arrays([vocabulary, *split_words]),
        concat_ranges(starts[token_ids], sizes[token_ids]),
        sizes[token_ids],
    )


def _iter_words(token: str) -> Iterator[str]:
    for word in _WORD_END.split(token):
        size = (
            2
            if _UNSPACED_SCRIPTS.search(word)
            else STEM_CHARACTERS if len(word) > MAX_WORD_LENGTH else len(word)
        )
        yield from (
            word[start : start + size] for start in range(max(len(word) - size, 0) + 1)
        )


def _normalize_word(word: str) -> str:
    return re.sub(r"(.)\1{2,}", r"\1", word.translate(_LEETSPEAK_TABLE))


def dense_features(texts: pa.Array, lexicon: Lexicon, views: np.ndarray) -> np.ndarray:
    """Compute one row of `FEATURES` per text. `views` selects the lexicon weight column for each text."""
    words = _TokenizedTexts(texts)
    word_hits, lexicon_indices, weights = words.look_up(words.plain, lexicon, views)
    stem_hits, _, stem_weights = words.look_up(words.stems, lexicon, views)
    strong_hits = word_hits[weights >= STRONG_WEIGHT_THRESHOLD]
    strong_pairs = distinct(
        words.text_of[strong_hits] << 32
        | lexicon_indices[weights >= STRONG_WEIGHT_THRESHOLD]
    )
    insults = words.where(pc.is_in(words.plain, pa.array(INSULTS)))
    offensive = distinct(np.concatenate([insults, strong_hits]))
    pronouns = words.where(pc.is_in(words.plain, pa.array(SECOND_PERSON)))
    is_all_caps = pc.and_(
        pc.utf8_is_upper(words.spellings), pc.greater(pc.utf8_length(words.plain), 1)
    )
    obfuscated = words.where(words.obfuscated)
    columns = {
        "insult_density": words.rate(insults),
        "lexicon_density": words.rate(word_hits, weights),
        "strong_lexicon_density": words.rate(strong_hits),
        "distinct_strong_words": np.bincount(strong_pairs >> 32, minlength=len(texts)),
        "strongest_word": words.greatest(word_hits, weights),
        "stem_density": words.rate(stem_hits, stem_weights),
        "strongest_stem": words.greatest(stem_hits, stem_weights),
        "second_person_density": words.rate(pronouns),
        "second_person_proximity": words.rate(words.near(offensive, pronouns)),
        "capitals_rate": words.rate(words.where(is_all_caps)),
        "punctuation_rate": words.rate(
            words.where(pc.match_substring_regex(words.spellings, "[!?]"))
        ),
        "obfuscation_rate": words.rate(obfuscated),
        "obfuscated_insult_rate": words.rate(
            np.intersect1d(offensive, obfuscated, assume_unique=True)
        ),
    }
    return np.column_stack([columns[name] for name in FEATURES])


def term_counts(texts: pa.Array, classes: np.ndarray) -> pa.Table:
    """Count the `texts` containing each `term` (word or stem) per `class`, an integer below 256."""
    words, tables = _TokenizedTexts(texts), []
    for terms in words.plain, words.stems:
        encoded = terms.dictionary_encode()
        term_ids = encoded.indices.to_numpy().astype(np.int64)[words.spelling_of]
        keys, counts = run_length_encode(
            distinct((term_ids << 8 | classes[words.text_of]) << 24 | words.text_of)
            >> 24
        )
        tables.append(
            pa.table(
                {
                    "term": encoded.dictionary.take(keys >> 8),
                    "class": keys & 255,
                    "texts": counts,
                }
            )
        )
    return pa.concat_tables(tables)

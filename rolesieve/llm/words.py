"""Find boundaries that a tokenizer never merges across, and words that can skip pre-tokenization."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Latin, Greek and Cyrillic letters. Each is at most two UTF-8 bytes, and no pair of them composes.
LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))

# Byte lookup tables for boundary detection. No UTF-8 whitespace begins with a word-start byte.
_IS_WORD_START = np.array(
    [byte > 32 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)
_IS_VISIBLE = np.array([32 < byte < 127 for byte in range(256)])
_IS_PUNCTUATION = np.array([byte in b".,;:!?" for byte in range(256)])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def find_word_boundaries(data: np.ndarray, letters: str) -> np.ndarray:
    """Return the unsorted offsets at which UTF-8 bytes can be split into words.

    Boundaries fall at the space before a word, at punctuation after a letter, and after a single
    newline. Each split yields more duplicate words, so fewer need encoding. Non-ASCII letters count
    only if in ``letters``, since others may normalise to a mark that merges with what follows.
    """
    is_two_byte_letter = np.zeros(1 << 16, dtype=bool)
    is_two_byte_letter[
        [int.from_bytes(char.encode()) for char in letters if not char.isascii()]
    ] = True
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    punct_offsets = np.flatnonzero(_IS_PUNCTUATION[data[1:]]) + 1
    line_starts = np.flatnonzero(data[1:-1] == ord("\n")) + 2
    prev_two_bytes = (
        data[punct_offsets - 2].astype(np.int32) << 8 | data[punct_offsets - 1]
    )
    return np.concatenate(
        [
            space_offsets[_IS_WORD_START[data[space_offsets + 1]]],
            punct_offsets[
                _IS_LETTER[data[punct_offsets - 1]] | is_two_byte_letter[prev_two_bytes]
            ],
            line_starts[
                _IS_VISIBLE[data[line_starts - 2]] & _IS_WORD_START[data[line_starts]]
            ],
        ]
    )


class Spelling(NamedTuple):
    """Translation table from letters and a leading space to their normalised, pre-tokenized forms.

    Normalising and pre-tokenizing a word costs several times as much as encoding it. A plain word
    (one made only of mapped letters) is never split, so a per-character lookup replaces both steps.
    """

    by_code_point: dict[int, str]

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "Spelling":
        """Build the table by probing each character, skipping those with context-dependent output."""

        def pre_tokenize(text: str) -> list[str]:
            if tokenizer.normalizer is not None:
                text = tokenizer.normalizer.normalize_str(text)
            if tokenizer.pre_tokenizer is None:
                return [text]
            return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if any(set(token.content) <= {" ", *LETTERS} for token in added_tokens):
            return cls({})
        char_map = {}
        for letter in LETTERS:
            mapped = "".join(pre_tokenize(letter))
            if mapped and pre_tokenize(f"{letter}a{letter * 2}") == [
                f"{mapped}a{mapped * 2}"
            ]:
                char_map[letter] = mapped
        if len(space_parts := pre_tokenize(" a")) == 1 and space_parts[0].endswith("a"):
            char_map[" "] = space_parts[0].removesuffix("a")
        return cls(str.maketrans(char_map))

    @property
    def letters(self) -> str:
        """The mapped ``LETTERS``, which never cause a word to be split."""
        return "".join(map(chr, self.by_code_point)).replace(" ", "")

    def is_plain(self, words: pa.Array) -> np.ndarray:
        """Return a boolean mask of the words that ``spell`` supports."""
        if not self.letters:
            return np.zeros(len(words), dtype=bool)
        space_pattern = " ?" if ord(" ") in self.by_code_point else ""
        mask = pc.match_substring_regex(words, rf"\A{space_pattern}[{self.letters}]+\z")
        return mask.to_numpy(zero_copy_only=False)

    def spell(self, word: str) -> str:
        """Translate a plain word into the form that the tokenizer passes to its model."""
        return word.translate(self.by_code_point)

"""Convert text in any script to arrays of word hashes, ignoring case and punctuation."""

import numpy as np
import pyarrow.compute as pc
import regex
import xxhash

from tillroll.llm.texts import iter_text_chunks

# Unicode has no letters or digits beyond its first four planes.
_NUM_CODE_POINTS = 0x40000
# Kana and the common ideographs are written without spaces, so each character counts as a word.
_CJK_RANGE = range(0x3040, 0xA000)


def hash_multipliers(name: str, count: int) -> np.ndarray:
    """Generate pseudorandom odd 64-bit multipliers that are deterministic across machines."""
    return np.array(
        [xxhash.xxh64_intdigest(name.encode(), seed) | 1 for seed in range(count)],
        np.uint64,
    )


class Alphabet:
    """The set of word characters, defined by a regex character class."""

    def __init__(self, word_characters: str):
        all_chars = (
            np.arange(_NUM_CODE_POINTS, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "replace")
        )
        masked_chars = regex.sub(
            f"[^{word_characters}]+", lambda match: "\0" * len(match[0]), all_chars
        )
        self._folded = _to_code_points(pc.utf8_lower(masked_chars).as_py())
        self._by_position = hash_multipliers("position", 256)

    def fold(self, text: str) -> np.ndarray:
        """Return the lower-case code points of `text`, with non-word characters set to zero."""
        return self._folded.take(_to_code_points(text), mode="clip")

    def word_hashes(self, text: str) -> np.ndarray:
        """Return an odd 32-bit hash for each word in `text`."""
        return np.concatenate(
            [self._hashes(self.fold(f" {chunk}")) for chunk in iter_text_chunks(text)]
        )

    def _hashes(self, code_points: np.ndarray) -> np.ndarray:
        is_cjk = code_points - np.uint32(_CJK_RANGE.start) < len(_CJK_RANGE)
        starts = (
            np.flatnonzero(
                (code_points[1:] != 0)
                & ((code_points[:-1] == 0) | is_cjk[1:] | is_cjk[:-1])
            )
            + 1
        )
        word_start = np.zeros(len(code_points), np.int64)
        word_start[starts] = starts
        positions = (
            np.arange(len(code_points)) - np.maximum.accumulate(word_start)
        ) & 255
        sums = np.add.reduceat(code_points * self._by_position.take(positions), starts)
        return (sums >> 32).astype(np.uint32) | 1


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")

"""Edit distance between lines, in letters and in words: the index keys that find near lines, and the exact checks."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import xxhash

# A word is a run without blanks. Letters of scripts that put no blanks between words count as words of their own.
A_WORD = re.compile("[\u0e00-\u0eff\u2e80-\U0010ffff]|[^\0- \u0e00-\u0eff\u2e80-\U0010ffff]+")
# One word in so many may differ between near lines.
WORDS_PER_EDIT = 10
# Words in an index key.
GRAM = 2
KEY_BITS = 40
# 64-bit numbers that hold the word parities of a line when pairs are compared.
MARKS = 8
BASE = 0x9E3779B97F4A7C15

def _key(length: int, segment: int, piece: str) -> int:
    """A signed 64-bit key for a segment of lines of one length."""
    return xxhash.xxh64_intdigest(piece.encode("utf-8", "surrogatepass"), length * 16 + segment) - 2**63


def _segments(length: int, most: int) -> Iterator[tuple[int, int, int]]:
    """Number, start and size of the ``most`` + 1 segments of a line of ``length``; sizes differ by one at most."""
    start = 0
    for i in range(most + 1):
        size = (length + i) // (most + 1)
        yield i, start, size
        start += size


def own_keys(line: str, most: int) -> list[int]:
    """A key for each segment of ``line``."""
    return [_key(len(line), i, line[start : start + size]) for i, start, size in _segments(len(line), most)]


def probe_keys(line: str, most: int) -> list[int]:
    """Keys of which any line of the same length or shorter within ``most`` edits has at least one.

    Edits can touch all but one segment of the other line. That segment is in ``line`` too, shifted by what was
    inserted and deleted before it: ``i`` edits at most lie left of segment i, the others to its right.
    """
    found = []
    for shorter in range(min(most, len(line)) + 1):
        for i, start, size in _segments(len(line) - shorter, most):
            for shift in range(-most, most + 1):
                left, right = abs(shift), abs(shorter - shift)
                if left <= i and right <= most - i and 0 <= start + shift <= len(line) - size:
                    found.append(_key(len(line) - shorter, i, line[start + shift : start + shift + size]))
    return found


def within(a: str, b: str, most: int) -> bool:
    """Whether ``most`` edits (insertions, deletions, replacements) or fewer turn ``a`` into ``b``.

    Bit-parallel: one machine word holds the band of 2 ``most`` + 1 cells of the distance table around
    the diagonal, and each letter of ``b`` moves the band one step down it.
    """
    if abs(len(a) - len(b)) > most:
        return False
    # Equal ends do not matter, and most lines that come here differ in one place.
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[start:], b[start:]
    end = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), min(len(a), len(b)))
    a, b = a[: len(a) - end], b[: len(b) - end]
    if not a or not b:
        return max(len(a), len(b)) <= most
    width = 2 * most + 1
    full = (1 << width) - 1
    # reached[k]: bit i is set if cell i of the band costs k or less; cell i stands for a's place j + i - most.
    reached = [(1 << most + k + 1) - (1 << most) for k in range(most + 1)]
    for j, letter in enumerate(b):
        same = sum(1 << i for i in range(width) if 0 <= j + i - most < len(a) and a[j + i - most] == letter)
        before, reached = reached, []
        for k in range(most + 1):
            cells = before[k] & same
            if k:
                cells |= before[k - 1] | before[k - 1] >> 1 | reached[k - 1] << 1
            reached.append(cells & full)
    return bool(reached[most] >> len(a) - len(b) + most & 1)


def _word_hashes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The line number and a hash of each word of ``text``."""
    codes = np.frombuffer((text + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    blank, alone = codes <= 32, (codes >= 0x2E80) | (codes >= 0xE00) & (codes < 0xF00)
    opens = ~blank
    opens[1:] &= blank[:-1] | alone[1:] | alone[:-1]
    starts = np.flatnonzero(opens)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    # A word's letters weigh powers of an odd number, which has an inverse modulo 2**64; that takes out where the word starts.
    powers, inverses = (np.cumprod(np.full(len(codes), x, np.uint64)) for x in (BASE, pow(BASE, -1, 2**64)))
    hashes = np.add.reduceat(np.where(blank, np.uint64(0), codes * powers), starts) * inverses[starts]
    return np.cumsum(codes == 10)[starts], hashes ^ hashes >> np.uint64(29)


def word_marks(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of each line, and whether it has an odd number of the words of each of 64 * ``MARKS`` classes, as rows of
    ``MARKS`` 64-bit numbers. An edited word changes two bits at most.
    """
    line, hashes = _word_hashes("\n".join(lines))
    classes = (hashes * np.uint64(BASE) >> np.uint64(40)).astype(np.int64) % (64 * MARKS)
    marks = np.zeros((len(lines), MARKS), np.int64)
    np.bitwise_xor.at(marks, (line, classes // 64), np.int64(1) << classes % 64)
    return np.bincount(line, minlength=len(lines)), marks


def _word_runs(text: str) -> tuple[np.ndarray, ...]:
    """All runs of ``GRAM`` words within the lines of ``text``: line number, hash and place of each; then the words and the
    word parities of each line: 64 bits of which an edited word changes two at most.
    """
    line, hashes = _word_hashes(text)
    if len(hashes) < GRAM:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sizes = np.bincount(line)
    begins = np.cumsum(sizes) - sizes
    parities = np.zeros(len(sizes), np.int64)
    np.bitwise_xor.at(parities, line, np.int64(1) << (hashes * np.uint64(BASE) >> np.uint64(58)).astype(np.int64))
    runs = np.zeros(len(hashes) - GRAM + 1, np.uint64)
    for i in range(GRAM):
        runs = runs * np.uint64(0xBF58476D1CE4E5B9) + hashes[i : len(runs) + i]
    runs = (runs ^ runs >> np.uint64(31)) * np.uint64(BASE) >> np.uint64(64 - KEY_BITS)
    whole = np.flatnonzero(line[: len(runs)] == line[GRAM - 1 :])
    return line[whole], runs[whole].astype(np.int64), whole - begins[line[whole]], sizes, parities


def count_runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The runs of words that index keys are taken from, and in how many lines of ``text`` each occurs."""
    line, runs, *_ = _word_runs(text)
    return np.unique(np.unique(line << KEY_BITS | runs) & 2**KEY_BITS - 1, return_counts=True)


def word_keys(text: str, common: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, ...]:
    """Index keys of all lines of ``text``: line number, key, words in the line, first and last place of the key in it,
    and the line's word parities.

    Each edited word breaks ``GRAM`` runs of words at most. So if all runs are put in one order, the first that two near lines share
    stands behind no more than ``GRAM`` runs for each edit in either line, and these first runs are the keys. Any order will do.
    Rare runs come first, so that few other lines have them: ``common`` holds common runs, ascending, and a rank below 32 for each.
    """
    line, runs, place, words, parities = _word_runs(text)
    # The longer of two near lines may have more words, and so allow more edits, than this one.
    edits = words // (WORDS_PER_EDIT - 1)
    able = np.flatnonzero(edits[line])
    if not len(able):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    line, runs, place = line[able], runs[able], place[able]
    rank = np.zeros(len(runs), np.int64)
    if common is not None and len(common[0]):
        at = np.minimum(np.searchsorted(common[0], runs), len(common[0]) - 1)
        rank = np.where(common[0][at] == runs, common[1][at], 0)
    both = (line << 5 | rank) << KEY_BITS | runs
    order = np.argsort(both)
    both, place = both[order], place[order]
    new = np.flatnonzero(np.diff(both, prepend=-1))
    line = both[new] >> KEY_BITS + 5
    before = np.arange(len(new)) - np.searchsorted(line, line)
    kept = before <= GRAM * edits[line]
    first, last = (x.reduceat(place, new)[kept] for x in (np.minimum, np.maximum))
    line = line[kept]
    return line, both[new][kept] & 2**KEY_BITS - 1, words[line], first, last, parities[line]


def words_within(a: str, b: str) -> bool:
    """Whether at most one word in ``WORDS_PER_EDIT`` of the longer line must be inserted, deleted or replaced to get the other.

    Bit-parallel: the differences along a column of the distance table are the bits of two numbers.
    """
    one, other = A_WORD.findall(a), A_WORD.findall(b)
    most = max(len(one), len(other)) // WORDS_PER_EDIT
    # An edit takes at most one word out of either line for good.
    words, other_words = set(one), set(other)
    if abs(len(one) - len(other)) > most or len(words - other_words) > most or len(other_words - words) > most:
        return False
    places: dict[str, int] = {}
    for i, word in enumerate(one):
        places[word] = places.get(word, 0) | 1 << i
    full, top, edits = (1 << len(one)) - 1, 1 << len(one) >> 1, len(one)
    up, down = full, 0
    for word in other:
        same = places.get(word, 0)
        level = ((same & up) + up ^ up) | same | down
        right_up, right_down = down | ~(level | up) & full, up & level
        edits += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = right_up << 1 | 1, right_down << 1
        up, down = (right_down | ~(level | right_up)) & full, right_up & level & full
    return edits <= most
